"""Staff profiling and the salary report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STATS = ("count", "mean", "stddev", "min", "max")


def join_salaries(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Inner equi-join on id, keeping both ids: ``id, name, age, gender, salary_id, salary``."""
    s = salaries.select(F.col("id").alias("salary_id"), "salary")
    return employees.join(s, employees["id"] == s["salary_id"], "inner").select(
        employees["id"], "name", "age", "gender", "salary_id", "salary")


def salary_report(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """``gender, sum_salary, avg_salary`` over the distinct, complete joined rows.

    Distinct joined rows are exactly the join of the distinct rows of each side, and a joined row is
    complete exactly when both of its halves are, so each side is cleaned first. Deduplication is an
    aggregation that collapses copies inside each task before the shuffle, so a row repeated many
    times costs one row per task; the join then sits directly on its shuffles by id, where adaptive
    execution can split an id that is still heavy.
    """
    emp = employees.select("id", "name", "age", "gender").na.drop().dropDuplicates()
    sal = salaries.select(F.col("id").alias("salary_id"), "salary").na.drop().dropDuplicates()
    joined = emp.join(sal, emp["id"] == sal["salary_id"], "inner")
    return (joined.groupBy("gender")
            .agg(F.sum("salary").cast("bigint").alias("sum_salary"), F.avg("salary").alias("avg_salary"))
            .orderBy(F.desc("sum_salary"), F.asc("gender")))


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """``summary, <column>``: count, mean, sample standard deviation, min and max as doubles.

    One aggregation pass; nulls are ignored.
    """
    return (df.select(column).summary(*_STATS)
            .select("summary", F.col(column).cast("double").alias(column)))


def one_row_per(df: DataFrame, keys: list[str], order: str | None = None) -> DataFrame:
    """One row for each distinct key (null is a key). Given ``order``, the row with the smallest value."""
    if order is None:
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*others), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def id_name_label(df: DataFrame, sep: str = "_") -> DataFrame:
    """``id_name`` = id as text, the separator, then the name; null if either is null."""
    return df.select(F.concat(F.col("id").cast("string"), F.lit(sep), F.col("name")).alias("id_name"))


def reshape(df: DataFrame) -> DataFrame:
    """``id, name, sex, age_next``: gender renamed, the next year's age derived, age dropped."""
    return (df.withColumnRenamed("gender", "sex")
            .withColumn("age_next", F.col("age") + 1)
            .drop("age")
            .select("id", "name", "sex", "age_next"))


def unsettled_ids(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """``id, staff_versions, salary_values``: every id without exactly one staff record and one salary.

    Copies of a row count once and null salaries not at all. Both tables are stacked and deduplicated
    together, which leaves few rows per id for the count.
    """
    staff = employees.select("id", F.struct("name", "age", "gender").alias("record"), F.lit(None).cast("int").alias("salary"))
    paid = salaries.select("id", F.lit(None).cast(staff.schema["record"].dataType).alias("record"), "salary")
    counts = staff.unionByName(paid).distinct().groupBy("id").agg(
        F.count("record").alias("staff_versions"), F.count("salary").alias("salary_values"))
    return counts.where("staff_versions <> 1 or salary_values <> 1")
