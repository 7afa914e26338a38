"""Jobs over the passenger manifest: row arithmetic, totals, cleaning,
labelling, splitting and summaries; plus the same row arithmetic over the
order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import pack_array, positive_mean, row_sum
from tessera.operators import aggregates, columns, sampling
from tessera.storage import read_table

NUMERIC_PARTS = ["pclass", "sibsp", "parch", "fare"]


def row_arithmetic_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class: rows, mean right-to-left row sum (NaN carries the running
    sum) and mean of the positive parts of [pclass, sibsp, parch, fare]."""
    p = read_table(spark, base_dir, "passengers")
    v = pack_array(NUMERIC_PARTS)
    per_row = p.select(
        "pclass", row_sum(v).alias("row_sum"), positive_mean(v).alias("positive_mean")
    )
    return per_row.groupBy("pclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("row_sum").alias("mean_row_sum"),
        F.avg("positive_mean").alias("mean_positive"),
    )


ROW_ARITHMETIC_MEANS_SQL = """
SELECT pclass, count(*) AS n,
       avg(CAST(pclass AS DOUBLE) + sibsp + parch + fare) AS mean_row_sum,
       avg(coalesce(list_avg(list_filter([pclass, sibsp, parch, fare]::DOUBLE[],
                                         lambda x: x > 0 AND NOT isnan(x))),
                    'NaN'::DOUBLE)) AS mean_positive
FROM passengers GROUP BY pclass
"""


def reduce_fold_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of sibling counts by reduction, and by a fold whose starting
    value 10 is added once."""
    p = read_table(spark, base_dir, "passengers")
    return p.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sibsp").cast("long").alias("total"),
        aggregates.fold_sum("sibsp", 10).cast("long").alias("folded"),
    )


REDUCE_FOLD_TOTALS_SQL = """
SELECT count(*) AS n, CAST(sum(sibsp) AS BIGINT) AS total,
       CAST(coalesce(sum(sibsp), 0) + 10 AS BIGINT) AS folded
FROM passengers
"""

# Age ranges checked in order: (low, high, high inclusive, label).
AGE_RANGES = [(5.0, 22.0, True, "young"), (2.0, 5.0, False, "active")]


def age_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """First matching age range: 5-22 young, 2 to under 5 active, else elder."""
    p = read_table(spark, base_dir, "passengers").select("passenger_id", "age")
    return columns.bucket_by_ranges(p, "age", AGE_RANGES, "elder", out="bucket")


AGE_BUCKETS_SQL = """
SELECT passenger_id, age,
       CASE WHEN age >= 5 AND age <= 22 THEN 'young'
            WHEN age >= 2 AND age < 5 THEN 'active'
            ELSE 'elder' END AS bucket
FROM passengers
"""

# Embarkation code -> port name.
PORT_NAMES = {"S": "south", "C": "centre", "Q": "quay"}


def port_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embarkation code -> port name, 'unknown' for anything else and NULL."""
    p = read_table(spark, base_dir, "passengers").select("passenger_id", "embarked")
    return columns.recode_values(p, "embarked", PORT_NAMES, "unknown", out="port")


PORT_RECODE_SQL = """
SELECT passenger_id, embarked,
       CASE embarked WHEN 'S' THEN 'south' WHEN 'C' THEN 'centre' WHEN 'Q' THEN 'quay'
            ELSE 'unknown' END AS port
FROM passengers
"""


def fill_constants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill gaps with mean age, mean fare, empty cabin and ticket, port 'S'."""
    p = read_table(spark, base_dir, "passengers")
    means = columns.column_means(p, ["age", "fare"])
    values = {"age": means["age"], "fare": means["fare"], "cabin": "", "ticket": "",
              "embarked": "S"}
    return columns.fill_constants(p, values)


FILL_CONSTANTS_SQL = """
WITH m AS (SELECT avg(age) AS age_mean, avg(fare) AS fare_mean FROM passengers)
SELECT passenger_id, survived, pclass, name, sex,
       coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END, m.age_mean) AS age,
       sibsp, parch, coalesce(ticket, '') AS ticket,
       coalesce(CASE WHEN isnan(fare) THEN NULL ELSE fare END, m.fare_mean) AS fare,
       coalesce(cabin, '') AS cabin, coalesce(embarked, 'S') AS embarked
FROM passengers, m
"""


def keyed_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """70/30 train/test side per distinct passenger from an MD5 of the id."""
    ids = read_table(spark, base_dir, "passengers").select("passenger_id").distinct()
    return ids.select("passenger_id", sampling.keyed_side("passenger_id", 0.7, 42).alias("side"))


KEYED_SPLIT_SQL = """
SELECT passenger_id,
       CASE WHEN CAST(('0x' || left(md5('42:' || CAST(passenger_id AS VARCHAR)), 8)) AS UBIGINT)
                 / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT passenger_id FROM passengers)
"""


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of age and fare."""
    p = read_table(spark, base_dir, "passengers")
    return aggregates.describe_columns(p, ["age", "fare"])


DESCRIBE_COLUMNS_SQL = """
SELECT 'age' AS column_name, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS stddev,
       min(age) AS min, max(age) AS max FROM passengers
UNION ALL
SELECT 'fare', count(fare), avg(fare), stddev_samp(fare), min(fare), max(fare) FROM passengers
"""


def approx_fare_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare quartiles per class with rank error well under 1%."""
    p = read_table(spark, base_dir, "passengers")
    q = aggregates.approx_quantiles(p, ["pclass"], "fare", [0.25, 0.5, 0.75], accuracy=10000)
    return q.select("pclass", "q", F.col("value").alias("fare"))


def lineitem_positive_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per return flag of the order lines: rows, and the mean over rows of
    the mean of the positive parts of quantity, discount and tax."""
    lines = read_table(spark, base_dir, "lineitem")
    v = pack_array(["l_quantity", "l_discount", "l_tax"])
    return lines.groupBy("l_returnflag").agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(positive_mean(v)), 6).alias("mean_positive"),
    )


LINEITEM_POSITIVE_MEANS_SQL = """
SELECT l_returnflag, count(*) AS n,
       round(avg(coalesce(list_avg(list_filter([l_quantity, l_discount, l_tax],
                                               lambda x: x > 0 AND NOT isnan(x))),
                          'NaN'::DOUBLE)), 6) AS mean_positive
FROM lineitem GROUP BY l_returnflag
"""
