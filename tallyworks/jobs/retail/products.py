"""Jobs that derive a product catalog and product categories from invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.jobs.retail.inputs import invoice_lines
from tallyworks.operators.aggregates import group_mode, quantiles
from tallyworks.operators.customers import top_items
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.features.transforms import Scale
from tallyworks.operators.models.clustering import kmeans
from tallyworks.operators.text import (
    STOP_WORDS,
    term_frequency,
    tokenize,
    extract_words,
)
from tallyworks.plans.lineage import materialize
from tallyworks.sources.outputs import OutputWriter

# Stock codes for postage, manual entries, discounts, samples and bank fees.
NON_PRODUCT_CODES = ("DOT", "M", "POST", "D", "S", "BANK CHARGES")
# Colours are treated as stop words because they do not indicate a product's category.
COLOURS = tuple(
    "black blue brown cream gold green grey ivory orange pink purple red silver white yellow".split()
)
ALPHA_WORD_PATTERN = r"(?<![\p{L}\p{N}])\p{L}+(?![\p{L}\p{N}])"
NUM_CATEGORIES = 5
VOCABULARY_SIZE = 100


@job
def product_catalog_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each stock code's modal description and median price over its distinct variants. Writes ``catalog``."""
    lines = invoice_lines(spark, data_dir).filter(
        ~F.col("stock_code").isin(*NON_PRODUCT_CODES)
    )
    variants = materialize(
        lines.select("stock_code", "description", "unit_price").dropna().distinct()
    )
    catalog = (
        group_mode(variants, ["stock_code"], "description")
        .join(
            quantiles(variants, ["stock_code"], "unit_price", {"median_price": 0.5}),
            "stock_code",
        )
        .join(
            variants.groupBy("stock_code").agg(F.count("*").alias("variants")),
            "stock_code",
        )
    )
    return OutputWriter(spark, "product_catalog_build", out_dir).table(
        "catalog", catalog.filter("median_price > 0")
    )


def categorise_products(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster the products in priced invoice lines using k-means on frequent-term counts and scaled log price.

    Returns the products (most frequent ``description``, median ``price`` and ``cluster``) and their term counts.
    """
    prices = quantiles(lines, ["stock_code"], "unit_price", {"price": 0.5})
    products = materialize(
        prices.join(
            group_mode(lines, ["stock_code"], "description"), "stock_code", "left"
        )
    )
    words = extract_words("description", strip_tags=False, pattern=ALPHA_WORD_PATTERN)
    terms = materialize(tokenize(products, ["stock_code"], words, STOP_WORDS + COLOURS))

    vocabulary = term_frequency(terms, [], VOCABULARY_SIZE).select("term", "position")
    term_counts = (
        terms.join(vocabulary, "term")
        .groupBy("stock_code")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("position", "occurrences"))
            ).alias("counts")
        )
    )
    log_price_df = products.withColumn("dearness", F.log1p("price"))
    scaled_df = (
        Recipe(["dearness"], [Scale(method="range")])
        .fit(log_price_df)
        .transform(log_price_df)
    )
    features_df = materialize(scaled_df.join(term_counts, "stock_code", "left"))
    vector = F.expr(
        f"array_append(transform(sequence(1, {VOCABULARY_SIZE}), i -> coalesce(counts[i], 0D)), dearness)"
    )
    clustered_df = kmeans(features_df, "stock_code", vector, NUM_CATEGORIES).assign(
        features_df
    )
    return clustered_df.select("stock_code", "description", "price", "cluster"), terms


@job
def product_text_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster products into five categories by description and price, labelling each with its most frequent terms.

    Writes ``product_clusters``, overall ``term_frequencies`` and ``cluster_term_frequencies``.
    """
    writer = OutputWriter(spark, "product_text_clusters", out_dir)
    products, terms = categorise_products(
        invoice_lines(spark, data_dir).filter(
            "description IS NOT NULL AND unit_price > 0"
        )
    )
    products = writer.table("product_clusters", products)
    terms = terms.join(products.select("stock_code", "cluster"), "stock_code")
    occurrences = F.sum("occurrences").alias("occurrences")
    writer.tables(
        term_frequencies=terms.groupBy("term").agg(occurrences),
        cluster_term_frequencies=terms.groupBy("cluster", "term").agg(occurrences),
    )
    labelled_df = products.join(
        top_items(terms, ["cluster"], "term", "occurrences", 5, "top_terms"),
        "cluster",
        "left",
    )
    return labelled_df.select(*products.columns, "top_terms").fillna("", ["top_terms"])
