"""Outlier detection for rent reports, and rent trends with the outliers excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import MICROSECONDS_PER_DAY
from areascope.operators.ranking import group_medians
from areascope.operators.skew import skew_join
from areascope.plans.areas.districts import DISTRICT_KEYS
from areascope.plans.rents.reported import filter_finite_reports
from areascope.runtime import materialize
from areascope.sources.tables import Tables

# A report is an outlier if its rent is above or below the district median by more than this factor.
OUTLIER_FACTOR = 2.0


def rent_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """List outlier reports, such as zeros and misplaced digits, relative to their district's exact median.

    Other jobs include every finite rent, so this shows which reports skew their means. The median is unreliable
    when `district_reports` is small, and no reports are flagged if it is zero or negative.
    """
    flagged_reports = flag_outliers(
        Tables(spark, data_dir).read("rent_reports"), factor
    )
    return flagged_reports.filter("outlier").selectExpr(
        "report_id",
        *DISTRICT_KEYS,
        "rent",
        "median AS district_median",
        "size AS district_reports"
    )


def district_rent_trends(
    spark: SparkSession, data_dir: str, *, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Compute each district's mean rent and yearly change (least-squares slope), excluding outliers.

    `yearly_change` is null if all the reports have the same timestamp.
    """
    inliers = flag_outliers(
        Tables(spark, data_dir).read("rent_reports"), factor
    ).filter("NOT outlier")
    epoch_years = F.unix_micros("reported_at") / (365.25 * MICROSECONDS_PER_DAY)
    return inliers.groupBy(*DISTRICT_KEYS).agg(
        F.count("*").alias("report_count"),
        F.avg("rent").alias("mean_rent"),
        F.when(
            F.max("reported_at") > F.min("reported_at"),
            F.regr_slope("rent", epoch_years),
        ).alias("yearly_change"),
    )


def flag_outliers(reports: DataFrame, factor: float) -> DataFrame:
    """Deduplicate valid reports and add the district's report count (`size`), its `median` and an `outlier` flag."""
    valid_reports = materialize(
        filter_finite_reports(reports, *DISTRICT_KEYS).distinct()
    )
    medians = materialize(
        group_medians(valid_reports, DISTRICT_KEYS, "rent", "report_id")
    )
    in_range = F.col("rent").between(F.col("median") / factor, F.col("median") * factor)
    is_outlier = (F.col("median") > 0) & ~in_range
    return skew_join(
        valid_reports, medians, DISTRICT_KEYS, spread_by="report_id", size="size"
    ).withColumn("outlier", is_outlier)
