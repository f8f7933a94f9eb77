"""Typed access to schemaless JSON documents using Spark's variant type."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit, try_parse_json

from tripstrata.functions.evaluation import with_pushdown_barrier

# Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped
# in an array ending with this sentinel, which is the second element only if nothing follows the
# value. The sentinel is randomly generated for each run so stored data cannot spoof it.
END_SENTINEL = uuid.uuid4().int % 2**62
IS_SINGLE_JSON_VALUE = f"try_variant_get(_parsed, '$[1]', 'bigint') <=> {END_SENTINEL}"


def with_json_fields(df: DataFrame, json_column: str, **fields: Column) -> DataFrame:
    """Parse a JSON string column once and add `fields`, built from this module's getters.

    A getter returns null unless the input is exactly one JSON value and the field has the requested
    JSON type, so the string "12" is not read as a number. For duplicate keys, the last value is
    used. Spark only supports this through a session config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = try_parse_json(concat(lit("["), json_column, lit(f",{END_SENTINEL}]")))
    return df.withColumn("_parsed", parsed).select(
        *df.columns, with_pushdown_barrier(**fields)
    )


def json_root() -> Column:
    return expr(f"IF({IS_SINGLE_JSON_VALUE}, try_variant_get(_parsed, '$[0]'), NULL)")


def text_at(path: str) -> Column:
    value_sql = f"try_variant_get(_parsed, '$[0].{path}', 'string')"
    return expr(
        f"IF(schema_of_variant({_variant_path_sql(path)}) = 'STRING' AND {IS_SINGLE_JSON_VALUE}, {value_sql}, NULL)"
    )


def integer_at(path: str) -> Column:
    value_sql = f"try_cast(to_json({_variant_path_sql(path)}) AS BIGINT)"
    return expr(
        f"IF(schema_of_variant({_variant_path_sql(path)}) = 'BIGINT' AND {IS_SINGLE_JSON_VALUE}, {value_sql}, NULL)"
    )


def number_at(path: str) -> Column:
    return expr(
        f"IF({IS_SINGLE_JSON_VALUE}, try_cast(to_json({_variant_path_sql(path)}) AS DOUBLE), NULL)"
    )


def _variant_path_sql(path: str) -> str:
    return f"try_variant_get(_parsed, '$[0].{path}')"
