"""Jobs that process the alternate names (akas) in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans.names import markets, search, serving
from reelkeep.sources.exports import read_documents, write_documents
from reelkeep.sources.tables import Tables
from reelkeep.workspace import new_temp_folder


def localization_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's catalog coverage and how many titles are renamed there."""
    tables = Tables(spark, data_dir)
    return markets.compute_region_coverage(tables.akas, tables.basics)


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the title overlap between pairs of regions."""
    return markets.compute_region_overlap(Tables(spark, data_dir).akas)


def localization_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's 100 most-voted movies that have no localized name."""
    tables = Tables(spark, data_dir)
    return markets.find_top_localization_gaps(tables.akas, tables.basics, tables.votes)


def display_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the display name for each title and storefront locale."""
    tables = Tables(spark, data_dir)
    return serving.choose_display_names(tables.akas, tables.basics)


def title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested JSON document per title and read the export back."""
    tables = Tables(spark, data_dir)
    output_dir = new_temp_folder(spark, "documents")
    write_documents(serving.build_documents(tables.akas, tables.basics), output_dir)
    return read_documents(spark, output_dir, serving.DOCUMENT_SCHEMA)


def title_name_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each title's names, 100 per page, for stores with a document size limit."""
    tables = Tables(spark, data_dir)
    return serving.build_name_pages(tables.akas, tables.basics)


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple titles in the same region."""
    return search.find_ambiguous_names(Tables(spark, data_dir).akas)


def name_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a TF-IDF weighted inverted index of all names and read it back."""
    return search.write_index(
        Tables(spark, data_dir).akas, new_temp_folder(spark, "index")
    )
