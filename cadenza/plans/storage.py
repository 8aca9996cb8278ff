"""Storage queries: clustered layout, search export and result previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadenza import schemas
from cadenza.operators import charts
from cadenza.plans.catalog import build_search_documents
from cadenza.sources import Catalog, TableStore, export_search_documents as export, summarize
from cadenza.sources.store import new_run_folder

SEARCH_DOCUMENT = StructType([StructField(c, StringType()) for c in (
    "track_id", "track_name", "album_id", "album_name", "artist_id", "artist_name", "genres")])


def write_clustered(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Store clean tracks laid out by id ascending, popularity descending; read back."""
    store = store or TableStore(spark, new_run_folder(spark, "clustered"))
    store.write_clustered(Catalog(spark, root).clean_tracks, "tracks", schemas.INDEX_KEYS["tracks"])
    return store.read("tracks")


def export_search_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the search documents as JSON, one document per row; read the export back."""
    target = target or f"{new_run_folder(spark, 'search-export')}/search_documents"
    export(build_search_documents(Catalog(spark, root)), target)
    return spark.read.schema(SEARCH_DOCUMENT).json(target)


def result_preview(spark: SparkSession, root: str) -> DataFrame:
    """Row count and first five rows of the TopTracks chart, in chart order."""
    rows = charts.top_track_rows(Catalog(spark, root).clean_tracks)
    return summarize(rows.select("id", "name", "popularity"), 5,
                     [F.col("popularity").desc(), F.col("id").asc()])
