"""Staff profiling and salary reporting over ``employees`` and ``salaries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import staff
from quarry.plans import read

SALARY_REPORT_BY_GENDER_SQL = """
WITH j AS (SELECT e.id, e.name, e.age, e.gender, s.id AS salary_id, s.salary
           FROM employees e JOIN salaries s ON e.id = s.id),
d AS (SELECT DISTINCT * FROM j),
c AS (SELECT * FROM d WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
      AND salary_id IS NOT NULL AND salary IS NOT NULL)
SELECT gender, CAST(sum(salary) AS BIGINT) AS sum_salary, avg(salary) AS avg_salary
FROM c GROUP BY gender ORDER BY sum_salary DESC, gender
"""

EMPLOYEE_SALARY_JOIN_SQL = """
SELECT e.id, e.name, e.age, e.gender, s.id AS salary_id, s.salary FROM employees e JOIN salaries s ON e.id = s.id
"""

EMPLOYEE_AGE_SUMMARY_SQL = """
SELECT 'count' AS summary, CAST(count(age) AS DOUBLE) AS age FROM employees
UNION ALL SELECT 'mean', avg(age) FROM employees
UNION ALL SELECT 'stddev', stddev_samp(age) FROM employees
UNION ALL SELECT 'min', CAST(min(age) AS DOUBLE) FROM employees
UNION ALL SELECT 'max', CAST(max(age) AS DOUBLE) FROM employees
"""

EMPLOYEE_DISTINCT_SQL = "SELECT DISTINCT id, name, age, gender FROM employees"

EMPLOYEE_FILL_GENDER_SQL = "SELECT id, name, age, coalesce(gender, 'Male') AS gender FROM employees"

EMPLOYEE_AGE_FILTER_SQL = "SELECT id, name, age, gender FROM employees WHERE age >= 30"

EMPLOYEE_ID_NAME_SQL = "SELECT CAST(id AS VARCHAR) || '_' || name AS id_name FROM employees"

EMPLOYEE_RESHAPE_SQL = "SELECT id, name, gender AS sex, age + 1 AS age_next FROM employees"

EMPLOYEE_COMPLETE_ROWS_SQL = """
SELECT id, name, age, gender FROM employees
WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
"""

EMPLOYEES_SQL_VIEW_SQL = "SELECT id, name, age, gender FROM employees"

STAFF_SALARY_RECONCILIATION_SQL = """
WITH s AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT id, name, age, gender FROM employees) GROUP BY id),
p AS (SELECT id, count(DISTINCT salary) AS n FROM salaries GROUP BY id),
i AS (SELECT id FROM s UNION SELECT id FROM p)
SELECT i.id, CAST(coalesce(s.n, 0) AS BIGINT) AS staff_versions, CAST(coalesce(p.n, 0) AS BIGINT) AS salary_values
FROM i LEFT JOIN s ON i.id IS NOT DISTINCT FROM s.id LEFT JOIN p ON i.id IS NOT DISTINCT FROM p.id
WHERE coalesce(s.n, 0) <> 1 OR coalesce(p.n, 0) <> 1
"""


def salary_report_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Total and average salary per gender over distinct, complete staff-salary rows."""
    return staff.salary_report(read(spark, root, "employees"), read(spark, root, "salaries"))


def employee_salary_join(spark: SparkSession, root: str) -> DataFrame:
    """Every staff row paired with every salary row of the same id."""
    return staff.join_salaries(read(spark, root, "employees"), read(spark, root, "salaries"))


def employee_age_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of age."""
    return staff.describe_column(read(spark, root, "employees"), "age")


def employee_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows without whole-row repeats."""
    return read(spark, root, "employees").distinct()


def employee_one_per_gender(spark: SparkSession, root: str) -> DataFrame:
    """One staff row per distinct gender value."""
    return staff.one_row_per(read(spark, root, "employees"), ["gender"])


def employee_fill_gender(spark: SparkSession, root: str, value: str = "Male") -> DataFrame:
    """Staff rows with a missing gender set to ``value``."""
    return read(spark, root, "employees").na.fill(value, ["gender"])


def employee_age_filter(spark: SparkSession, root: str, predicate: str = "age>=30") -> DataFrame:
    """Staff rows matching a SQL predicate."""
    return read(spark, root, "employees").where(predicate)


def employee_id_name(spark: SparkSession, root: str) -> DataFrame:
    """The label ``<id>_<name>`` of every staff row."""
    return staff.id_name_label(read(spark, root, "employees"))


def employee_reshape(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows with gender renamed to sex and age replaced by next year's age."""
    return staff.reshape(read(spark, root, "employees"))


def employee_complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows with a value in every column."""
    return read(spark, root, "employees").na.drop()


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Any ``n`` staff rows, for a quick look."""
    return read(spark, root, "employees").limit(n)


def employees_sql_view(spark: SparkSession, root: str, view: str = "t1", replace: bool = True) -> DataFrame:
    """Staff rows registered as a session view and read back with SQL text.

    ``replace=False`` registers strictly and fails if the view name is taken.
    """
    df = read(spark, root, "employees")
    if replace:
        df.createOrReplaceTempView(view)
    else:
        df.createTempView(view)
    return spark.sql(f"select * from {view}").select(*[F.col(c) for c in ("id", "name", "age", "gender")])


def staff_salary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ids on which the staff and salary tables are incomplete or contradictory."""
    return staff.unsettled_ids(read(spark, root, "employees"), read(spark, root, "salaries"))
