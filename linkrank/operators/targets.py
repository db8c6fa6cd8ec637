"""Where links really lead, for readers rather than for the ranking.

The ranking takes targets literally, so ``[[Page|label]]``, ``[[Page#Part]]``
and ``[[page]]`` all point to names that no page carries.  Here such targets
are traced to the title they mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.names import fold_name
from linkrank.functions.text import TRIM_CHARS

NO_BREAK_SPACE = "\u00a0"


def target_pages(counts: DataFrame) -> DataFrame:
    """``dst, page`` for every distinct target that can be traced to a title.

    A target that is a title leads there.  Otherwise the part before the first
    '|' or '#' counts: a title written exactly so, or else the only title that
    is equal up to letter case and Unicode composition.
    """
    titles = counts.select(F.col("src").alias("title")).where("title != ''").distinct()
    alike = (titles.select("title", fold_name("title").alias("fold")).groupBy("fold")
             .agg(F.min("title").alias("alike"), F.count(F.lit(1)).alias("n"))
             .where("n = 1").select("fold", "alike"))
    name = F.btrim(F.regexp_extract("dst", "^[^|#]*", 0), F.lit(TRIM_CHARS + NO_BREAK_SPACE))
    targets = counts.select("dst").where("dst != ''").distinct().withColumn("name", name)
    return (targets.withColumn("fold", fold_name("name"))
            .join(titles.select(F.col("title").alias("dst"), F.col("title").alias("whole")),
                  "dst", "left")
            .join(titles.select(F.col("title").alias("name"), F.col("title").alias("part")),
                  "name", "left")
            .join(alike, "fold", "left")
            .select("dst", F.coalesce("whole", "part", "alike").alias("page"))
            .where("page IS NOT NULL"))


def resolve_links(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``page``, the title each link leads to, to rows with ``src`` and ``dst``.

    A bare '#section' stays on its own page.  ``page`` is null where no title,
    or more than one, fits.  Only distinct targets are traced; the links
    themselves meet the answers in one join whose right side has unique keys,
    so a target that many links share can be split.
    """
    own_page = F.when(F.startswith("dst", F.lit("#")), F.nullif("src", F.lit("")))
    return links.join(target_pages(counts), "dst", "left").select(
        *links.columns, F.coalesce("page", own_page).alias("page"))
