"""The back-office jobs as DataFrame operators, one module per business area."""
