"""Product enrichment: article and molecule joins, class filter, defaults.

Both dimensions are catalogues whose size does not grow with the order
lines, so they are broadcast after a row-count check and the fact table is
never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.functions.joins import broadcast_if_small
from refillwise.operators.columns import ARTICLE_COLUMNS, MOLECULE_COLUMNS
from refillwise.operators.filters import filter_classified

CLASSIFIED_COLUMNS = [
    "cust_no", "ord_no", "ord_line_no", "extract_ts", "transaction_dte",
    "pharm_no", "official_pharmacode", *ARTICLE_COLUMNS, *MOLECULE_COLUMNS,
    "product_atc", "mixed_dot", "product_dot_unit_pcg",
]


def article_side(articles: DataFrame) -> DataFrame:
    return articles.select(F.col("PHARMACODE").cast("long").alias("PHARMACODE"),
                           F.col("ART_ANR").cast("long").alias("ART_ANR"),
                           *ARTICLE_COLUMNS[1:])


def join_articles(df: DataFrame, articles: DataFrame) -> DataFrame:
    """Inner join on the pharmacode; repeated article codes repeat the line.

    Lines whose code is null or unknown to the articles are dropped.
    """
    side = broadcast_if_small(article_side(articles))
    return (df.withColumn("official_pharmacode",
                          F.col("official_pharmacode").cast("long"))
            .join(side, F.col("official_pharmacode") == side["PHARMACODE"],
                  "inner")
            .drop("PHARMACODE"))


def join_molecules(df: DataFrame, molecules: DataFrame) -> DataFrame:
    """Left join on the article number; several molecules repeat the line."""
    side = broadcast_if_small(
        molecules.select(F.col("ART_ANR").cast("long").alias("ART_ANR"),
                         *MOLECULE_COLUMNS))
    return df.join(side, "ART_ANR", "left")


def derive_product_atc(df: DataFrame) -> DataFrame:
    """The drug class is the first six characters of the EPHMRA code."""
    return df.withColumn("product_atc",
                         F.substring("product_atc_ephmra", 1, 6))


def default_dot_per_unit(df: DataFrame) -> DataFrame:
    """A missing therapy-days-per-unit value defaults to 1.0."""
    return df.withColumn("product_dot_unit_pcg",
                         F.coalesce(F.col("product_dot_unit_pcg"),
                                    F.lit(1.0)))


def classify_lines(order_lines: DataFrame, articles: DataFrame,
                   molecules: DataFrame) -> DataFrame:
    """Order lines of known customers matched to articles and molecules.

    Keeps every input column, adds the article and molecule attributes and
    ``product_atc``; lines without both class codes are dropped. The class
    filter and the customer filter run before the joins so the scan can
    push them down.
    """
    lines = filter_classified(order_lines.where(F.col("cust_no").isNotNull()))
    lines = join_molecules(join_articles(lines, articles), molecules)
    return default_dot_per_unit(derive_product_atc(lines))


def classified_lines(order_lines: DataFrame, articles: DataFrame,
                     molecules: DataFrame) -> DataFrame:
    """The line identity, product keys and therapy days of classified lines."""
    return classify_lines(order_lines, articles, molecules) \
        .select(*CLASSIFIED_COLUMNS)


def remaining(df: DataFrame) -> DataFrame:
    """Lines with a known shop product number (the refill population)."""
    return df.where(F.col("pharm_no").isNotNull())


def enrichment_row_counts(order_lines: DataFrame, articles: DataFrame,
                          molecules: DataFrame) -> DataFrame:
    """Rows kept after each enrichment step.

    Steps 3 to 6 are conditional counts over one pass of the joined lines;
    the input and article-join counts are scalar subqueries over narrow
    projections, so no step re-reads more than its own columns.
    """
    total = order_lines.select(F.count(F.lit(1))).scalar()
    art_keys = broadcast_if_small(article_side(articles).select("PHARMACODE"))
    art = (order_lines.select(F.col("official_pharmacode").cast("long")
                              .alias("official_pharmacode"))
           .join(art_keys, F.col("official_pharmacode") == F.col("PHARMACODE"))
           .select(F.count(F.lit(1))).scalar())
    joined = join_molecules(join_articles(order_lines, articles), molecules)
    classified = (F.col("product_atc_who").isNotNull()
                  & F.col("product_atc_ephmra").isNotNull())
    known_cust = classified & F.col("cust_no").isNotNull()
    known_prod = known_cust & F.col("pharm_no").isNotNull()
    row = joined.agg(
        total.alias("input"),
        art.alias("articles_joined"),
        F.count(F.lit(1)).alias("molecules_joined"),
        F.count_if(classified).alias("classified"),
        F.count_if(known_cust).alias("customer_known"),
        F.count_if(known_prod).alias("product_known"))
    names = ["input", "articles_joined", "molecules_joined", "classified",
             "customer_known", "product_known"]
    stack = ", ".join(f"{i + 1}, '{n}', `{n}`" for i, n in enumerate(names))
    return row.selectExpr(
        f"stack({len(names)}, {stack}) AS (step_no, step, rows)") \
        .select(F.col("step_no").cast("int"), "step",
                F.col("rows").cast("long"))


def dimension_key_check(order_lines: DataFrame, articles: DataFrame,
                        molecules: DataFrame) -> DataFrame:
    """Row, distinct, null and repeated key counts of both dimensions.

    ``unmatched`` counts the distinct non-null referencing keys the dimension
    lacks: order-line pharmacodes for articles, article numbers for molecules.
    """
    def key_stats(table: DataFrame, name: str, key: str,
                  refs: DataFrame) -> DataFrame:
        per_key = table.groupBy(F.col(key).alias("k")).agg(
            F.count(F.lit(1)).alias("n"))
        stats = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.count("k").alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))),
                       F.lit(0)).alias("null_keys"),
            F.count_if(F.col("k").isNotNull() & (F.col("n") > 1))
            .alias("repeated_keys"))
        ref_keys = refs.where(F.col("r").isNotNull()).select("r").distinct()
        unmatched = (ref_keys.join(
            table.select(F.col(key).alias("r")).where(F.col("r").isNotNull())
            .distinct(), "r", "left_anti")
            .select(F.count(F.lit(1))).scalar())
        return (stats.withColumn("unmatched", unmatched)
                .select(F.lit(name).alias("table"),
                        F.col("rows").cast("long"),
                        F.col("distinct_keys").cast("long"),
                        F.col("null_keys").cast("long"),
                        F.col("repeated_keys").cast("long"),
                        F.col("unmatched").cast("long")))

    arts = key_stats(articles, "articles", "PHARMACODE",
                     order_lines.select(
                         F.col("official_pharmacode").cast("long").alias("r")))
    mols = key_stats(molecules, "molecules", "ART_ANR",
                     articles.select(F.col("ART_ANR").cast("long").alias("r")))
    return arts.unionByName(mols)
