"""Predict directory sections for reports that match no keyword."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import SECTION_RULES, SectionRules
from fieldtally.functions.amounts import count_where
from fieldtally.operators.directory import deduplicate_catalog, match_keywords
from fieldtally.operators.visits import parse_identified_visits
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import Source, scan_table

# Labeled reports on every fifth catalog line are held out as the test set.
_HOLDOUT_MODULUS = 5
# Total weight of a report's audience features, measured in title bigrams.
_AUDIENCE_WEIGHT = 10
# Chinese titles have no spaces, so tokenize them into character bigrams.
_TITLE_BIGRAMS_EXPR = "regexp_extract_all(title, '(?s)(?=(..))', 1)"


def report_section_suggestions(
    spark: SparkSession, source: Source, rules: SectionRules = SECTION_RULES
) -> DataFrame:
    """Suggest a section for each report whose id has no keyword, and for a held-out test set.

    Trains Naive Bayes on reports whose id matches exactly one section. Features come from the title
    and the sections of the viewers' other reports, never from the id. Compare ``known_section``
    with ``suggested_section`` on the test set to measure accuracy.
    """
    reports = materialize(
        _label_reports(scan_table(spark, source, "report_catalog"), rules)
    )
    sections = sorted(reports.agg(F.collect_set("taught")).first()[0])
    if not sections:
        return reports.selectExpr(
            "report_id", "known_section", "string(NULL) AS suggested_section"
        )

    reports = reports.withColumn(
        "label", F.array_position(F.lit(sections), F.col("taught")) - 1
    )
    audiences = _build_audience_features(
        scan_table(spark, source, "visit_log"), reports, len(sections)
    )
    share_cols = audiences.columns[1:]
    enriched = materialize(
        reports.join(audiences, "report_id", "left").fillna(0, share_cols)
    )

    hashing_tf = HashingTF(inputCol="terms", outputCol="title_terms", numFeatures=2**12)
    assembler = VectorAssembler(
        inputCols=["title_terms", *share_cols], outputCol="features"
    )
    tokenized = enriched.withColumn("terms", F.expr(_TITLE_BIGRAMS_EXPR))
    features = assembler.transform(hashing_tf.transform(tokenized))
    model = NaiveBayes(smoothing=0.1).fit(features.filter("label IS NOT NULL"))
    suggested = F.get(F.lit(sections), F.col("prediction").cast("int")).alias(
        "suggested_section"
    )
    unlabeled = features.filter("label IS NULL")
    return model.transform(unlabeled).select("report_id", "known_section", suggested)


def _label_reports(catalog: DataFrame, rules: SectionRules) -> DataFrame:
    """Return the reports whose id matches at most one section, labeled with that section.

    ``taught`` is the training label: ``known_section``, or null for held-out reports.
    """
    reports = deduplicate_catalog(catalog).filter("report_id != ''")
    matches = match_keywords(reports, F.col("report_id"), rules).groupBy("report_id")
    return (
        reports.join(
            matches.agg(F.collect_set("section").alias("named")), "report_id", "left"
        )
        .filter("named IS NULL OR size(named) = 1")
        .selectExpr("report_id", "title", "pos", "named[0] AS known_section")
        .withColumn(
            "taught", F.expr(f"IF(pos % {_HOLDOUT_MODULUS} = 0, NULL, known_section)")
        )
    )


def _build_audience_features(
    visit_log: DataFrame, reports: DataFrame, num_labels: int
) -> DataFrame:
    """Compute each label's weighted average share of the reports that a report's viewers visit.

    Each report is excluded from its own viewers' shares to prevent label leakage.
    """
    views = materialize(
        parse_identified_visits(visit_log)
        .select("viewer", "report_id")
        .distinct()
        .join(reports.select("report_id", "label"), "report_id")
    )
    viewer_counts = views.groupBy("viewer").agg(
        F.count("label").alias("labelled"),
        *(
            count_where(f"label = {label}").alias(f"in_{label}")
            for label in range(num_labels)
        ),
    )
    shares = (
        f"try_divide(in_{label} - int(label <=> {label}), labelled - int(label IS NOT NULL))"
        for label in range(num_labels)
    )
    weighted = (
        F.expr(f"{_AUDIENCE_WEIGHT} * avg({s}) AS share_{n}")
        for n, s in enumerate(shares)
    )
    return views.join(viewer_counts, "viewer").groupBy("report_id").agg(*weighted)
