"""Approximate reports: quick answers where exact counts would cost a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs.common import corpus
from linkrank.operators import estimate, profile
from linkrank.operators.extract import drop_blank_links, extract_links
from linkrank.operators.graph import link_counts

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_pages_estimate``: distinct page names, within 2%."""
    return estimate.approx_page_count(corpus(spark, data_dir))


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``q, in_links``: approximate quantiles of incoming link counts per target."""
    degrees = profile.in_degrees(link_counts(corpus(spark, data_dir)))
    return estimate.approx_quantiles(degrees, "in_links", QUANTILES)


def approx_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, in_links_estimate``: targets with at least 0.1% of all non-blank links."""
    links = drop_blank_links(extract_links(corpus(spark, data_dir)))
    top = estimate.heavy_targets(links, "dst", support=0.001, epsilon=0.0001)
    return top.select(F.col("dst").alias("page"), F.col("estimate").alias("in_links_estimate"))
