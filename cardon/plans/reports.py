"""Analytical reports over the mart's accepted facts.

Each report is a function of the accepted-facts DataFrame (see
``cardon.operators.facts.accepted_facts``), plus a job of the same name that
builds those facts from a folder of source tables. Aggregations are partial
per task before the shuffle; windows run over aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardon.functions.text import document_key
from cardon.operators.dimensions import beneficiary_members
from cardon.operators.selection import kth_smallest
from cardon.plans.model import (_WS, MEMBERS_SQL, ROUTED_GRANTS_SQL, _clean_sql, beneficiaries_latest, current_facts,
                                localities_homologated)
from cardon.sources.tables import Sources

TOTAL = "decimal(38,4)"
HIGH_VULNERABILITY = 0.75


def _total(col: str = "amount") -> F.Column:
    return F.sum(col).cast(TOTAL).alias("total_amount")


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_facts(Sources(spark, source_dir))


def _members(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return beneficiary_members(beneficiaries_latest(src), localities_homologated(src))


def last_year(facts: DataFrame) -> int | None:
    """The latest grant year present (a one-row summary)."""
    return facts.agg(F.max("year")).first()[0]


# --- per locality, programme and time -------------------------------------------------------

def locality_year(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("locality_id", "year")
            .agg(F.first("locality_name").alias("locality_name"),
                 F.count("*").alias("n_grants"),
                 F.countDistinct("beneficiary_id").alias("n_beneficiaries"),
                 F.count_if(F.col("vulnerability_index") >= HIGH_VULNERABILITY).alias("n_high_vulnerability"),
                 _total())
            .select("locality_id", "locality_name", "year", "n_grants", "n_beneficiaries",
                    "n_high_vulnerability", "total_amount"))


# Reference SQL (DuckDB). An index of at least 0.75 is a clamped raw score of at least 745.
LOCALITY_YEAR_ASSISTANCE_SQL = ROUTED_GRANTS_SQL + f"""
SELECT locality_id, any_value({_clean_sql('locality_name')}) AS locality_name, year, COUNT(*) AS n_grants,
       COUNT(DISTINCT beneficiary_id) AS n_beneficiaries,
       COUNT(*) FILTER (WHERE vulnerability_raw >= 745) AS n_high_vulnerability,
       CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
FROM f GROUP BY locality_id, year"""


def locality_year_assistance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid assistance per Salta locality and year: grants, people, highly vulnerable, money."""
    return locality_year(_facts(spark, source_dir))


def programme_month(facts: DataFrame) -> DataFrame:
    agg = (facts.groupBy("programme_code", "month")
           .agg(F.count("*").alias("n_grants"), F.countDistinct("beneficiary_id").alias("n_beneficiaries"),
                _total()))
    return agg.withColumn("avg_amount", F.col("total_amount").cast("double") / F.col("n_grants"))


PROGRAMME_MONTH_TOTALS_SQL = ROUTED_GRANTS_SQL + """
SELECT programme_canonical AS programme_code, CAST(date_trunc('month', granted_at) AS DATE) AS month,
       COUNT(*) AS n_grants, COUNT(DISTINCT beneficiary_id) AS n_beneficiaries,
       CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg_amount
FROM f GROUP BY ALL"""


def programme_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly grants, people and money per programme."""
    return programme_month(_facts(spark, source_dir))


def rollup_totals(facts: DataFrame) -> DataFrame:
    level = 4 - (F.grouping("year") + F.grouping("category") + F.grouping("department")
                 + F.grouping("locality_id"))
    return (facts.rollup("year", "category", "department", "locality_id")
            .agg(level.cast("int").alias("level"), F.count("*").alias("n_grants"), _total())
            .select("level", "year", "category", "department", "locality_id", "n_grants", "total_amount"))


ASSISTANCE_ROLLUP_SQL = ROUTED_GRANTS_SQL + f"""
SELECT CAST(4 - (GROUPING(year) + GROUPING(category) + GROUPING(department) + GROUPING(locality_id)) AS INTEGER)
         AS level,
       year, category, department, locality_id, COUNT(*) AS n_grants,
       CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
FROM (SELECT year, category, {_clean_sql('department')} AS department, locality_id, amount FROM f)
GROUP BY ROLLUP (year, category, department, locality_id)"""


def assistance_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals at every level of year > category > department > locality, with subtotals."""
    return rollup_totals(_facts(spark, source_dir))


def top_beneficiaries(facts: DataFrame, k: int = 10) -> DataFrame:
    per = facts.groupBy("year", "beneficiary_id").agg(F.count("*").alias("n_grants"), _total())
    w = Window.partitionBy("year").orderBy(F.col("total_amount").desc())
    return (per.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
            .select("year", "beneficiary_id", "rank", "n_grants", "total_amount"))


TOP_BENEFICIARIES_PER_YEAR_SQL = ROUTED_GRANTS_SQL + """
SELECT year, beneficiary_id, rank, n_grants, total_amount FROM (
  SELECT year, beneficiary_id, CAST(rank() OVER (PARTITION BY year ORDER BY total_amount DESC) AS INTEGER) AS rank,
         n_grants, total_amount
  FROM (SELECT year, beneficiary_id, COUNT(*) AS n_grants, CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
        FROM f GROUP BY year, beneficiary_id))
WHERE rank <= 10"""


def top_beneficiaries_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten beneficiaries receiving the most money each year, ties kept."""
    return top_beneficiaries(_facts(spark, source_dir))


def running_totals(facts: DataFrame) -> DataFrame:
    per = facts.groupBy("programme_code", "month").agg(F.sum("amount").cast(TOTAL).alias("month_amount"))
    w = Window.partitionBy("programme_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative_amount", F.sum("month_amount").over(w).cast(TOTAL))


PROGRAMME_RUNNING_TOTALS_SQL = ROUTED_GRANTS_SQL + """
SELECT programme_code, month, month_amount,
       CAST(SUM(month_amount) OVER (PARTITION BY programme_code ORDER BY month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4))
         AS cumulative_amount
FROM (SELECT programme_canonical AS programme_code, CAST(date_trunc('month', granted_at) AS DATE) AS month,
             CAST(SUM(amount) AS DECIMAL(38,4)) AS month_amount
      FROM f GROUP BY 1, 2)"""


def programme_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative money per programme, month by month."""
    return running_totals(_facts(spark, source_dir))


def month_change(facts: DataFrame) -> DataFrame:
    per = facts.groupBy("locality_id", "month").agg(_total())
    prev = per.select("locality_id", F.add_months("month", 1).alias("month"),
                      F.col("total_amount").alias("prev_amount"))
    joined = per.join(prev, ["locality_id", "month"], "left")
    prev_amount = F.coalesce(F.col("prev_amount"), F.lit(0).cast(TOTAL)).cast(TOTAL)
    return (joined.withColumn("prev_amount", prev_amount)
            .withColumn("change", (F.col("total_amount") - F.col("prev_amount")).cast(TOTAL))
            .withColumn("pct_change", F.when(F.col("prev_amount") != 0,
                                             F.col("change").cast("double") / F.col("prev_amount").cast("double")))
            .select("locality_id", "month", "total_amount", "prev_amount", "change", "pct_change"))


LOCALITY_MONTH_CHANGE_SQL = ROUTED_GRANTS_SQL + """,
m AS (SELECT locality_id, CAST(date_trunc('month', granted_at) AS DATE) AS month,
             CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
      FROM f GROUP BY 1, 2),
j AS (SELECT m.locality_id, m.month, m.total_amount, CAST(COALESCE(p.total_amount, 0) AS DECIMAL(38,4)) AS prev_amount
      FROM m LEFT JOIN m p ON p.locality_id = m.locality_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))
SELECT locality_id, month, total_amount, prev_amount, CAST(total_amount - prev_amount AS DECIMAL(38,4)) AS change,
       CASE WHEN prev_amount <> 0 THEN CAST(total_amount - prev_amount AS DOUBLE) / CAST(prev_amount AS DOUBLE) END
         AS pct_change
FROM j"""


def locality_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of assistance money per locality."""
    return month_change(_facts(spark, source_dir))


def department_share(facts: DataFrame) -> DataFrame:
    per = facts.groupBy("year", "department").agg(_total())
    year_total = F.sum("total_amount").over(Window.partitionBy("year"))
    return per.withColumn("share", F.col("total_amount").cast("double") / year_total.cast("double"))


DEPARTMENT_SHARE_OF_TOTAL_SQL = ROUTED_GRANTS_SQL + f"""
SELECT year, department, total_amount,
       CAST(total_amount AS DOUBLE) / CAST(SUM(total_amount) OVER (PARTITION BY year) AS DOUBLE) AS share
FROM (SELECT year, {_clean_sql('department')} AS department, CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
      FROM f GROUP BY ALL)"""


def department_share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department's share of the year's assistance money."""
    return department_share(_facts(spark, source_dir))


def conform_daily(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("locality_id", "programme_code", "grant_date")
            .agg(F.count("*").alias("n_grants"), F.countDistinct("beneficiary_id").alias("n_beneficiaries"),
                 _total()))


CONFORM_FACT_DAILY_SQL = ROUTED_GRANTS_SQL + """
SELECT locality_id, programme_canonical AS programme_code, CAST(granted_at AS DATE) AS grant_date,
       COUNT(*) AS n_grants, COUNT(DISTINCT beneficiary_id) AS n_beneficiaries,
       CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
FROM f GROUP BY ALL"""


def conform_fact_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted grants shaped into facts at locality, programme and day grain."""
    return conform_daily(_facts(spark, source_dir))


# --- vulnerability ---------------------------------------------------------------------------

def vulnerability_band(index: F.Column) -> F.Column:
    return (F.when(index.isNull(), F.lit("UNKNOWN"))
            .when(index < 0.25, F.lit("LOW"))
            .when(index < 0.50, F.lit("MEDIUM"))
            .when(index < 0.75, F.lit("HIGH"))
            .otherwise(F.lit("VERY_HIGH")))


def band_summary(facts: DataFrame) -> DataFrame:
    return (facts.withColumn("band", vulnerability_band(F.col("vulnerability_index")))
            .groupBy("year", "band")
            .agg(F.count("*").alias("n_grants"), F.countDistinct("beneficiary_id").alias("n_beneficiaries"),
                 _total()))


# The index as in the normalisation job, exact in integers; bands by index.
VULNERABILITY_BAND_SUMMARY_SQL = ROUTED_GRANTS_SQL + """
SELECT year, CASE WHEN idx IS NULL THEN 'UNKNOWN' WHEN idx < 0.25 THEN 'LOW' WHEN idx < 0.50 THEN 'MEDIUM'
                  WHEN idx < 0.75 THEN 'HIGH' ELSE 'VERY_HIGH' END AS band,
       COUNT(*) AS n_grants, COUNT(DISTINCT beneficiary_id) AS n_beneficiaries,
       CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
FROM (SELECT *, CASE WHEN vulnerability_raw IS NOT NULL THEN
        CAST(CAST((LEAST(GREATEST(CAST(vulnerability_raw * 100 AS BIGINT), 0), 100000) + 500) // 1000 AS DECIMAL(5,0)) * 0.01 AS DECIMAL(3,2)) END AS idx FROM f)
GROUP BY ALL"""


def vulnerability_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grants, people and money per vulnerability band and year."""
    return band_summary(_facts(spark, source_dir))


def uncovered_vulnerable(members: DataFrame, facts: DataFrame, year: int | None = None) -> DataFrame:
    year = last_year(facts) if year is None else year
    vulnerable = members.where(F.col("vulnerability_index") >= HIGH_VULNERABILITY)
    reached = facts.where(F.col("year") == year).select("beneficiary_id").distinct()
    last = facts.groupBy("beneficiary_id").agg(F.max("granted_at").alias("last_granted_at"))
    return (vulnerable.join(reached, "beneficiary_id", "left_anti")
            .join(last, "beneficiary_id", "left")
            .select("beneficiary_id", "locality_id", "vulnerability_index", "last_granted_at"))


UNCOVERED_VULNERABLE_BENEFICIARIES_SQL = ROUTED_GRANTS_SQL + f""",
mem AS ({MEMBERS_SQL}),
reached AS (SELECT DISTINCT beneficiary_id FROM f WHERE year = 2025),
last AS (SELECT beneficiary_id, MAX(granted_at) AS last_granted_at FROM f GROUP BY 1)
SELECT m.beneficiary_id, m.locality_id, m.vulnerability_index, last.last_granted_at
FROM mem m LEFT JOIN last ON last.beneficiary_id = m.beneficiary_id
WHERE m.vulnerability_index >= 0.75 AND m.beneficiary_id NOT IN (SELECT beneficiary_id FROM reached)"""


def uncovered_vulnerable_beneficiaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highly vulnerable in-scope beneficiaries with no accepted grant in the last year of data."""
    return uncovered_vulnerable(_members(spark, source_dir), _facts(spark, source_dir))


def vulnerable_coverage(members: DataFrame, facts: DataFrame, year: int | None = None) -> DataFrame:
    year = last_year(facts) if year is None else year
    vulnerable = members.where(F.col("vulnerability_index") >= HIGH_VULNERABILITY)
    reached = (facts.where(F.col("year") == year).select("beneficiary_id").distinct()
               .withColumn("_reached", F.lit(1)))
    return (vulnerable.join(reached, "beneficiary_id", "left")
            .groupBy("locality_id")
            .agg(F.count("*").alias("n_vulnerable"), F.count("_reached").alias("n_reached"))
            .withColumn("coverage", (F.col("n_reached") / F.col("n_vulnerable")).cast("double")))


VULNERABLE_COVERAGE_BY_LOCALITY_SQL = ROUTED_GRANTS_SQL + f""",
mem AS ({MEMBERS_SQL}),
reached AS (SELECT DISTINCT beneficiary_id FROM f WHERE year = 2025)
SELECT m.locality_id, COUNT(*) AS n_vulnerable, COUNT(reached.beneficiary_id) AS n_reached,
       CAST(COUNT(reached.beneficiary_id) AS DOUBLE) / COUNT(*) AS coverage
FROM mem m LEFT JOIN reached ON reached.beneficiary_id = m.beneficiary_id
WHERE m.vulnerability_index >= 0.75 GROUP BY m.locality_id"""


def vulnerable_coverage_by_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of highly vulnerable beneficiaries per locality reached in the last year of data."""
    return vulnerable_coverage(_members(spark, source_dir), _facts(spark, source_dir))


# --- per beneficiary -------------------------------------------------------------------------

def same_month_programmes(facts: DataFrame) -> DataFrame:
    per_programme = (facts.groupBy("beneficiary_id", "month", "category", "programme_code")
                     .agg(F.count("*").alias("_n"), F.sum("amount").alias("_amount")))
    return (per_programme.groupBy("beneficiary_id", "month", "category")
            .agg(F.array_sort(F.collect_list("programme_code")).alias("programmes"),
                 F.sum("_n").alias("n_grants"), F.sum("_amount").cast(TOTAL).alias("total_amount"))
            .where(F.size("programmes") >= 2))


MULTI_PROGRAMME_SAME_MONTH_SQL = ROUTED_GRANTS_SQL + """
SELECT beneficiary_id, CAST(date_trunc('month', granted_at) AS DATE) AS month, category,
       list_sort(list_distinct(list(programme_canonical))) AS programmes, COUNT(*) AS n_grants,
       CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
FROM f GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT programme_canonical) >= 2"""


def multi_programme_same_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beneficiaries drawing two or more programmes of one category in a month."""
    return same_month_programmes(_facts(spark, source_dir))


def frequency_histogram(facts: DataFrame) -> DataFrame:
    per = facts.groupBy("year", "beneficiary_id").agg(F.count("*").alias("grants_per_beneficiary"))
    return per.groupBy("year", "grants_per_beneficiary").agg(F.count("*").alias("n_beneficiaries"))


GRANT_FREQUENCY_HISTOGRAM_SQL = ROUTED_GRANTS_SQL + """
SELECT year, grants_per_beneficiary, COUNT(*) AS n_beneficiaries
FROM (SELECT year, beneficiary_id, COUNT(*) AS grants_per_beneficiary FROM f GROUP BY year, beneficiary_id)
GROUP BY year, grants_per_beneficiary"""


def grant_frequency_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many beneficiaries received one, two, three or more grants per year."""
    return frequency_histogram(_facts(spark, source_dir))


def age_group(age: F.Column) -> F.Column:
    return (F.when(age.isNull() | (age < 0), F.lit("UNKNOWN"))
            .when(age <= 17, F.lit("0-17"))
            .when(age <= 29, F.lit("18-29"))
            .when(age <= 59, F.lit("30-59"))
            .otherwise(F.lit("60+")))


def age_at(birth: F.Column, on: F.Column) -> F.Column:
    """Whole years from ``birth`` to the date ``on``."""
    before_birthday = ((F.month(on) < F.month(birth))
                       | ((F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))))
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_by_category(facts: DataFrame) -> DataFrame:
    age = age_at(F.col("birth_date"), F.col("grant_date"))
    return (facts.withColumn("age_group", age_group(age))
            .groupBy("year", "category", "age_group")
            .agg(F.count("*").alias("n_grants"), F.countDistinct("beneficiary_id").alias("n_beneficiaries"),
                 _total()))


AGE_GROUP_BY_CATEGORY_SQL = ROUTED_GRANTS_SQL + """,
x AS (SELECT *, CAST(granted_at AS DATE) AS d FROM f),
y AS (SELECT *, year(d) - year(birth_date)
                - CASE WHEN month(d) < month(birth_date) OR (month(d) = month(birth_date) AND day(d) < day(birth_date))
                       THEN 1 ELSE 0 END AS age
      FROM x)
SELECT year, category,
       CASE WHEN age IS NULL OR age < 0 THEN 'UNKNOWN' WHEN age <= 17 THEN '0-17' WHEN age <= 29 THEN '18-29'
            WHEN age <= 59 THEN '30-59' ELSE '60+' END AS age_group,
       COUNT(*) AS n_grants, COUNT(DISTINCT beneficiary_id) AS n_beneficiaries,
       CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
FROM y GROUP BY 1, 2, 3"""


def age_group_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assistance by age group at grant time and programme category."""
    return age_by_category(_facts(spark, source_dir))


def cohorts(facts: DataFrame) -> DataFrame:
    active = facts.select("beneficiary_id", "year").distinct()
    first = active.groupBy("beneficiary_id").agg(F.min("year").alias("cohort_year"))
    size = first.groupBy("cohort_year").agg(F.count("*").alias("cohort_size"))
    return (active.join(first, "beneficiary_id")
            .groupBy("cohort_year", "year").agg(F.count("*").alias("n_active"))
            .join(size, "cohort_year")
            .withColumn("retention", (F.col("n_active") / F.col("cohort_size")).cast("double"))
            .select("cohort_year", "year", "cohort_size", "n_active", "retention"))


FIRST_GRANT_COHORTS_SQL = ROUTED_GRANTS_SQL + """,
a AS (SELECT DISTINCT beneficiary_id, year FROM f),
c AS (SELECT beneficiary_id, MIN(year) AS cohort_year FROM a GROUP BY 1),
s AS (SELECT cohort_year, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_year, a.year, s.cohort_size, COUNT(*) AS n_active,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN c USING (beneficiary_id) JOIN s USING (cohort_year)
GROUP BY c.cohort_year, a.year, s.cohort_size"""


def first_grant_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of beneficiaries by the year of their first accepted grant."""
    return cohorts(_facts(spark, source_dir))


EPISODE_GAP_SECONDS = 90 * 24 * 3600
# Grants whose episodes one task finds, about.
GRANTS_PER_TASK = 500_000


def episodes(facts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS, tasks: int | None = None) -> DataFrame:
    """Episodes of each beneficiary's grants separated by more than ``gap_seconds``.

    Grants are first reduced to one row per beneficiary and day (two grants
    of one day are never a gap), so even a beneficiary holding a large share
    of all grants contributes at most one row per day to the window.
    ``tasks`` deals both steps over so many tasks; otherwise they run in those that
    made ``facts``, whose memory then holds the grants and their days at once.
    """
    def dealt(rows: DataFrame, *columns: str) -> DataFrame:
        return rows if tasks is None else rows.repartition(tasks, *columns)

    days = dealt(dealt(facts.select("beneficiary_id", "grant_date", "granted_at", "amount"), "beneficiary_id", "grant_date")
                 .groupBy("beneficiary_id", "grant_date")
                 .agg(F.min("granted_at").alias("_first"), F.max("granted_at").alias("_last"),
                      F.count("*").alias("_n"), F.sum("amount").alias("_amount")), "beneficiary_id")
    w = Window.partitionBy("beneficiary_id").orderBy("grant_date")
    prev_last = F.lag("_last").over(w)
    gap = F.col("_first") - prev_last
    limit = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    starts = days.withColumn("_start", F.when(prev_last.isNull() | (gap > limit), 1).otherwise(0))
    numbered = starts.withColumn("episode_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("beneficiary_id", "episode_no")
            .agg(F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"),
                 F.sum("_n").alias("n_grants"), F.sum("_amount").cast(TOTAL).alias("total_amount"))
            .select("beneficiary_id", F.col("episode_no").cast("int").alias("episode_no"), "started_at",
                    "ended_at", "n_grants", "total_amount"))


# Reference SQL (DuckDB): gaps and islands over every fact, in (granted_at, assistance_id) order.
ASSISTANCE_EPISODES_SQL = ROUTED_GRANTS_SQL + """,
o AS (SELECT beneficiary_id, assistance_id, granted_at, amount,
             lag(granted_at) OVER (PARTITION BY beneficiary_id ORDER BY granted_at, assistance_id) AS prev
      FROM f),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch(granted_at) - epoch(prev) > 90 * 86400 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY beneficiary_id ORDER BY granted_at, assistance_id ROWS UNBOUNDED PRECEDING)
                  AS episode_no
      FROM o)
SELECT beneficiary_id, CAST(episode_no AS INTEGER) AS episode_no, MIN(granted_at) AS started_at,
       MAX(granted_at) AS ended_at, COUNT(*) AS n_grants, CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
FROM s GROUP BY 1, 2"""


def assistance_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each beneficiary's assistance split into episodes separated by more than 90 days."""
    src = Sources(spark, source_dir)
    # Parquet footers give the number of rows.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), src.assistance().count() // GRANTS_PER_TASK + 1)
    return episodes(current_facts(src), tasks=tasks)


# --- programme outliers and approximate dashboards -------------------------------------------

OUTLIER_MADS = 5


def amount_outliers(facts: DataFrame, n_mads: int = OUTLIER_MADS) -> DataFrame:
    """Grants whose amount is more than ``n_mads`` median absolute deviations from the median.

    Median and MAD are the exact ceil(n/2)-th smallest values per programme.
    """
    base = facts.select("assistance_id", "programme_code", "amount")
    ks = base.groupBy("programme_code").agg(F.ceil(F.count("*") / 2).cast("long").alias("k"))
    median = kth_smallest(base, ["programme_code"], "amount", ks, "median")
    dev = (base.join(median, "programme_code")
           .withColumn("abs_dev", F.abs(F.col("amount") - F.col("median")).cast("decimal(19,4)")))
    mad = kth_smallest(dev.select("programme_code", "abs_dev"), ["programme_code"], "abs_dev", ks, "mad")
    out = dev.join(mad, "programme_code").where((F.col("mad") > 0) & (F.col("abs_dev") > n_mads * F.col("mad")))
    return out.select("assistance_id", "programme_code", "amount",
                      F.col("median").cast("decimal(19,4)").alias("median"),
                      F.col("mad").cast("decimal(19,4)").alias("mad"),
                      ((F.col("amount") - F.col("median")).cast("double") / F.col("mad").cast("double")).alias("deviation"))


# Reference SQL (DuckDB): median and MAD as the ceil(n/2)-th smallest values, by row numbers.
AMOUNT_OUTLIERS_BY_PROGRAMME_SQL = ROUTED_GRANTS_SQL + """,
a AS (SELECT assistance_id, programme_canonical AS programme_code, amount,
             row_number() OVER (PARTITION BY programme_canonical ORDER BY amount) AS rn,
             COUNT(*) OVER (PARTITION BY programme_canonical) AS n
      FROM f),
med AS (SELECT programme_code, amount AS median FROM a WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)),
d AS (SELECT a.assistance_id, a.programme_code, a.amount, med.median, abs(a.amount - med.median) AS abs_dev, a.n
      FROM a JOIN med ON a.programme_code = med.programme_code),
dr AS (SELECT *, row_number() OVER (PARTITION BY programme_code ORDER BY abs_dev) AS rn2 FROM d),
mad AS (SELECT programme_code, abs_dev AS mad FROM dr WHERE rn2 = CAST(ceil(n / 2.0) AS BIGINT))
SELECT d.assistance_id, d.programme_code, d.amount, CAST(d.median AS DECIMAL(19,4)) AS median,
       CAST(mad.mad AS DECIMAL(19,4)) AS mad, CAST(d.amount - d.median AS DOUBLE) / CAST(mad.mad AS DOUBLE) AS deviation
FROM d JOIN mad ON d.programme_code = mad.programme_code
WHERE mad.mad > 0 AND d.abs_dev > 5 * mad.mad"""


def amount_outliers_by_programme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted grants far from the typical amount of their programme (median and MAD)."""
    return amount_outliers(_facts(spark, source_dir))


QUANTILE_ACCURACY = 10_000  # rank error about 1 / accuracy


def amount_quantiles(facts: DataFrame) -> DataFrame:
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (facts.groupBy("programme_code").agg(F.count("*").alias("n_grants"), q.alias("_q"))
            .select("programme_code", "n_grants", *[F.col("_q")[i].cast("double").alias(n)
                                                    for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per programme."""
    return amount_quantiles(_facts(spark, source_dir))


HLL_LG_K = 14


def distinct_sketches(facts: DataFrame) -> DataFrame:
    """Mergeable HyperLogLog sketches of beneficiaries per locality and month."""
    return (facts.groupBy("locality_id", "month")
            .agg(F.hll_sketch_agg("beneficiary_id", HLL_LG_K).alias("beneficiary_sketch")))


def approx_distinct(facts: DataFrame) -> DataFrame:
    return (distinct_sketches(facts)
            .select("locality_id", "month",
                    F.hll_sketch_estimate("beneficiary_sketch").cast("double").alias("approx_beneficiaries")))


def approx_distinct_beneficiaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct beneficiaries per locality and month, from mergeable sketches."""
    return approx_distinct(_facts(spark, source_dir))


HEAVY_SHARE = 0.01
TRACKED_ITEMS = 10_000


def frequent_beneficiaries(facts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Beneficiaries holding at least ``share`` of all facts, from a frequent-items sketch.

    At most 1/share items can reach the share; the sketch tracks far more,
    and a cut at three quarters of the share separates those at or above it
    from those below half of it.
    """
    k = int(round(2 / share))
    top = facts.agg(F.count("*").alias("n"),
                    F.call_function("approx_top_k", F.col("beneficiary_id"), F.lit(k),
                                    F.lit(TRACKED_ITEMS)).alias("top"))
    items = top.select("n", F.explode("top").alias("t"))
    return (items.select(F.col("t.item").cast("long").alias("beneficiary_id"),
                         F.col("t.count").cast("double").alias("approx_grants"), "n")
            .where(F.col("approx_grants") >= 0.75 * share * F.col("n"))
            .select("beneficiary_id", "approx_grants", (F.col("approx_grants") / F.col("n")).alias("approx_share")))


def approx_frequent_beneficiaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beneficiaries, mostly institutions, holding a large share of all grants (approximate)."""
    return frequent_beneficiaries(_facts(spark, source_dir))


# --- people registered more than once ----------------------------------------------------------

def double_registrations(facts: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Money per registration of people paid under two or more registrations in one year.

    Registrations are aggregated before they meet by document number, and are counted by a plain
    aggregate that is joined back, so a number shared by very many people is never gathered in one task.
    """
    documents = (beneficiaries.select("beneficiary_id", document_key(F.col("document_number")).alias("doc_key"))
                 .where("doc_key IS NOT NULL"))
    paid = (facts.groupBy("beneficiary_id", "year").agg(F.count("*").alias("n_grants"), _total())
            .join(documents, "beneficiary_id"))
    several = paid.groupBy("doc_key", "year").agg(F.count("*").alias("n_paid_ids")).where("n_paid_ids >= 2")
    return (paid.join(several, ["doc_key", "year"])
            .select("doc_key", "year", "beneficiary_id", "n_paid_ids", "n_grants", "total_amount"))


DOUBLE_REGISTRATION_PAYMENTS_SQL = ROUTED_GRANTS_SQL + f""",
documents AS (
      SELECT beneficiary_id,
             NULLIF(regexp_replace(document_number, '[{_WS[1:-1]}.\\-\\x{{2010}}\\x{{2011}}]', '', 'g'), '') AS doc_key
      FROM b),
paid AS (
      SELECT k.doc_key, f.year, f.beneficiary_id, COUNT(*) AS n_grants, CAST(SUM(f.amount) AS DECIMAL(38,4)) AS total_amount
      FROM f JOIN documents k ON f.beneficiary_id = k.beneficiary_id WHERE k.doc_key IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, COUNT(*) OVER (PARTITION BY doc_key, year) AS n_paid_ids FROM paid) WHERE n_paid_ids >= 2"""


def double_registration_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """People granted assistance under several registrations in the same year, to recover double payments."""
    return double_registrations(_facts(spark, source_dir), beneficiaries_latest(Sources(spark, source_dir)))
