"""Broadcast and salted joins that handle large dimension tables and skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeband.session import create_local_dataframe

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 50_000
LEAST_HOT_SHARE = 1e-5

_PROBES_PER_SALT = 25
_FIELD_BYTES = 16


def can_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of primitive columns to check whether its estimated size is within the broadcast threshold."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{_FIELD_BYTES * len(df.columns)}L", *string_sizes])
    return (df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= BROADCAST_BYTES


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, key: str, id_col: str, how: str = "left"
) -> DataFrame:
    """Broadcast-join a dimension table if it is small enough (the usual case), otherwise use a salted join."""
    if can_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), key, how)
    return salted_join(fact_df, dim_df, key, id_col, how)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    id_col: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each hot ``key`` by ``id_col`` to distribute its fact rows across tasks.

    Only dimension rows with hot keys are replicated, once per salt. All other keys join unsalted in the
    same shuffle, so the result matches a plain join regardless of which keys are treated as hot. Pass
    ``probe`` to detect hot keys on a DataFrame that is cheaper than ``fact_df`` and has similar keys.
    """
    probe = fact_df if probe is None else probe
    salt_counts = find_hot_keys(probe, key)
    if not salt_counts:
        return fact_df.join(dim_df, key, how)
    hot_keys_df = F.broadcast(
        create_local_dataframe(
            fact_df.sparkSession, salt_counts.items(), "_hot bigint, _salts int"
        )
    )
    is_hot = F.expr(f"xxhash64(try_cast({key} AS {dict(probe.dtypes)[key]})) = _hot")

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(hot_keys_df, is_hot, "left").fillna({"_salts": 1})
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop("_hot", "_salts")

    salted_fact_df = with_salt(fact_df, f"pmod(hash({id_col}), _salts)")
    replicated_dim_df = with_salt(dim_df, "explode(sequence(0, _salts - 1))")
    return salted_fact_df.join(replicated_dim_df, [key, "_salt"], how).drop("_salt")


def find_hot_keys(rows: DataFrame, key: str) -> dict[int, int]:
    """Map the hash of each hot key, including null, to its salt count. A sampled estimate is sufficient.

    A hot key needs enough rows for two salts and at least ``LEAST_HOT_SHARE`` of all rows, bounding the result size.
    """
    sample_df = rows.select(key).sample(
        min(1.0, _PROBES_PER_SALT / ROWS_PER_SALT), seed=0
    )
    candidates_df = (
        sample_df.groupBy(F.xxhash64(key))
        .count()
        .filter(F.col("count") >= 2 * _PROBES_PER_SALT)
    )
    if candidates_df.isEmpty():
        return {}
    hot_keys_df = candidates_df.filter(
        F.col("count") >= LEAST_HOT_SHARE * sample_df.count()
    )
    return {
        key_hash: sample_count // _PROBES_PER_SALT
        for key_hash, sample_count in hot_keys_df.collect()
    }
