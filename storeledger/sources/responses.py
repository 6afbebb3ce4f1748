"""Responses downloaded from head office.

* Envelopes: ``{"result": ..., "<table>": [{...}, ...], ...}`` with every value sent as text.  Each array becomes
  a typed table (values converted with ``try_cast``, so a bad value is null instead of failing the run); a
  response whose result is 'error' is rejected whole.
* Encrypted lookups: ``{"result": "success", "payload": "<base64>"}`` or
  ``{"result": "error", "error": {"message": ...}}``.  Successful payloads are decrypted with AES (the mode is a
  parameter) into JSON records; failures keep their message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType


def parse_envelopes(responses: DataFrame, tables: dict[str, StructType], id_col: str = "response_no"
                    ) -> tuple[dict[str, DataFrame], DataFrame]:
    """({table: typed rows with ``id_col`` and ``position``}, rejects).  ``responses`` has ``id_col`` and
    ``response`` (JSON text)."""
    text_rows = ArrayType(MapType(StringType(), StringType()))
    envelope = StructType([StructField("result", StringType())]
                          + [StructField(name, text_rows) for name in tables])
    parsed = responses.select(id_col, F.from_json("response", envelope).alias("r"))
    ok = parsed.filter(F.coalesce(F.col("r.result"), F.lit("error")) != "error")
    rejects = parsed.filter(F.coalesce(F.col("r.result"), F.lit("error")) == "error").select(
        id_col, F.lit("error_response").alias("reason"))
    out = {}
    for name, schema in tables.items():
        rows = ok.select(id_col, F.posexplode(F.col(f"r.{name}")).alias("position", "row"))
        out[name] = rows.select(id_col, "position", *[
            F.expr(f"try_cast(row['{f.name}'] AS {f.dataType.simpleString()})").alias(f.name)
            for f in schema.fields])
    return out, rejects


def decrypt_payloads(responses: DataFrame, key: str, record: StructType, mode: str = "GCM",
                     id_col: str = "response_no") -> tuple[DataFrame, DataFrame]:
    """(records, failures).  ``key`` is the AES key as text (16, 24 or 32 bytes)."""
    schema = StructType([StructField("result", StringType()), StructField("payload", StringType()),
                         StructField("error", StructType([StructField("message", StringType())]))])
    parsed = responses.select(id_col, F.from_json("response", schema).alias("r"))
    success = F.col("r.result") == "success"
    plain = F.try_aes_decrypt(F.unbase64("r.payload"), F.lit(key), F.lit(mode)).cast("string")
    decrypted = parsed.filter(success).select(id_col, plain.alias("_json"))
    records = decrypted.filter(F.col("_json").isNotNull()).select(
        id_col, F.from_json("_json", record).alias("rec")).select(id_col, "rec.*")
    failures = (parsed.filter(~F.coalesce(success, F.lit(False))).select(
        id_col, F.coalesce(F.col("r.error.message"), F.lit("no message")).alias("message"))
        .unionByName(decrypted.filter(F.col("_json").isNull()).select(
            id_col, F.lit("payload could not be decrypted").alias("message"))))
    return records, failures
