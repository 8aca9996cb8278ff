"""Whole jobs: ingest, popularity charts, track similarity and playlist patterns.

Each job reads its inputs, stores every result under its own name in a
:class:`~cadenza.sources.TableStore` (replacing earlier content, laid out by its lookup or
sort keys) and reports what it stored. Without an explicit store, each job has one folder for
each catalog folder below the shared scratch root of ``spark.checkpoint.dir``, so a rerun
replaces what the last one stored.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cadenza import schemas
from cadenza.operators import changes, charts, patterns, search, taste
from cadenza.operators.catalog import search_documents
from cadenza.operators.cleaning import clean_albums, clean_artists, clean_tracks
from cadenza.operators.playlists import resolve_playlist_tracks
from cadenza.operators.recommendations import next_tracks
from cadenza.plans.catalog import build_search_documents, build_track_credits
from cadenza.plans.logs import listening_events
from cadenza.plans.playlists import build_baskets
from cadenza.plans.similarity import SCALED, SimilarityInputs
from cadenza.plans.storage import SEARCH_DOCUMENT
from cadenza.operators import similarity as sim
from cadenza.sources import Catalog, TableStore, export_search_documents, load_catalog, materialize
from cadenza.sources.store import input_signature, path_exists, run_concurrently, run_folder
from cadenza.streaming.events import distinct_events

CLEANERS = {"tracks": clean_tracks, "albums": clean_albums, "artists": clean_artists}

# Stored chart names with their sort keys (column, 1 ascending / -1 descending).
CHART_KEYS = {
    "TopTracks": [("popularity", -1), ("id", 1)],
    "TopAlbums": [("popularity", -1), ("id", 1)],
    "AnnualTopAlbums": [("releaseDate", -1), ("popularity", -1), ("id", 1)],
    "AnnualTopTracks": [("releaseDate", -1), ("track_popularity", -1), ("album_id", 1),
                        ("track_id", 1)],
    "FaveSingers": [("popularity", -1), ("id", 1)],
    "TopSingers": [("followers", -1), ("id", 1)],
    "FaveGenres": [("count", -1), ("avg_popularity", -1), ("genre", 1)],
    "AnnualFaveGenres": [("releaseDate", -1), ("count", -1), ("avg_popularity", -1),
                         ("genre", 1)],
}
# Similarity pairs are served per track: rows of one track together, nearest first.
SIMILARITY_ORDER = ["ori_track_id", "norm"]

_COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


# Tables whose leading key has values with very many rows: files are cut on all keys.
HOT_LEADING_KEY = {"playlist"}


def _store(spark: SparkSession, store: TableStore | None, label: str, root: str) -> TableStore:
    return store or TableStore(spark, run_folder(spark, label, root))


def store_tables(tables: Mapping[str, DataFrame], store: TableStore,
                 keys: Mapping[str, list[tuple[str, int]]] = schemas.INDEX_KEYS) -> dict[str, int]:
    """Clean tracks, albums and artists, and replace each stored table, laid out by its
    lookup keys. Returns rows stored per table."""
    def write(name, df):
        if name in CLEANERS:
            df = CLEANERS[name](df)
        own = keys.get(name, [])
        cut = len(own) if name in HOT_LEADING_KEY else 1
        return lambda: store.write_clustered(df, name, own, cut_keys=cut)

    return run_concurrently({name: write(name, df) for name, df in tables.items()})


def store_catalog(catalog: Catalog, store: TableStore, names=None) -> dict[str, int]:
    """:func:`store_tables` for the raw tables of a catalog folder."""
    return store_tables({name: catalog.raw(name) for name in names or list(schemas.RAW_TABLES)}, store)


def export_stored_catalog(store: TableStore, target: str) -> int:
    """Build the search documents from the stored tables and replace their export."""
    docs = search_documents(store.read("artists"), store.read("albums"), store.read("tracks"),
                            store.read("r_albums_artists"), store.read("r_albums_tracks"),
                            store.read("r_artist_genre"))
    return export_search_documents(docs, target)


def ingest_exports(spark: SparkSession, manifest: Mapping[str, Mapping], store: TableStore,
                   export_target: str | None = None, multi_line: bool = True) -> DataFrame:
    """The ingest job from CSV exports: load the tables that ``manifest`` names (see
    :func:`~cadenza.sources.load_catalog`), then store and export them as
    :func:`ingest_catalog` does, laid out by the manifest's index keys.

    Returns the exported search documents. A missing table or declared column raises
    ``ValueError`` before anything is stored.
    """
    missing = sorted(set(schemas.RAW_TABLES) - set(manifest))
    if missing:
        raise ValueError(f"the manifest lacks {', '.join(missing)}")
    tables, keys = load_catalog(spark, manifest, multi_line=multi_line)
    store_tables({name: tables[name] for name in schemas.RAW_TABLES}, store, keys)
    target = export_target or store.path("search_documents")
    export_stored_catalog(store, target)
    return spark.read.schema(SEARCH_DOCUMENT).json(target)


def ingest_catalog(spark: SparkSession, root: str, store: TableStore | None = None,
                   export_target: str | None = None) -> DataFrame:
    """The ingest job: store the ten catalog tables (three validated) and build and export
    the search documents. Returns (table_name, row_count) for the 11 stored results."""
    store = _store(spark, store, "ingest", root)
    counts = store_catalog(Catalog(spark, root), store)
    counts["search_documents"] = export_stored_catalog(store, export_target or store.path("search_documents"))
    return spark.createDataFrame(sorted(counts.items()), _COUNTS)


def chart_tables(store: TableStore) -> dict[str, DataFrame]:
    """The eight charts over a stored clean catalog, as unsorted row sets."""
    tracks, albums, artists = store.read("tracks"), store.read("albums"), store.read("artists")
    track_rows = charts.top_track_rows(tracks)
    album_rows = charts.top_album_rows(albums)
    album_tracks = charts.album_tracks(store.read("r_albums_tracks"), track_rows, album_rows)
    genre_rows = charts.artist_genre_rows(store.read("r_artist_genre"), artists)
    album_genres = charts.album_genre_rows(store.read("r_albums_artists"), genre_rows, album_rows)
    return {
        "TopTracks": track_rows,
        "TopAlbums": album_rows,
        "AnnualTopAlbums": album_rows.where(F.col("releaseDate") > charts.AFTER_MONTH),
        "AnnualTopTracks": album_tracks.where(F.col("releaseDate") > charts.AFTER_MONTH),
        "FaveSingers": charts.top_artists_by_popularity(artists),
        "TopSingers": charts.top_artists_by_followers(artists),
        "FaveGenres": charts.genre_chart(genre_rows),
        "AnnualFaveGenres": charts.monthly_genre_chart(album_genres),
    }


def run_popularity_charts(store: TableStore) -> DataFrame:
    """Compute the eight charts from the stored clean catalog and replace each stored
    chart, laid out by its sort keys. Returns (chart, row_count)."""
    def write(name, df):
        return lambda: store.write_clustered(df, name, CHART_KEYS[name], cut_keys=len(CHART_KEYS[name]))

    counts = run_concurrently({name: write(name, df) for name, df in chart_tables(store).items()})
    schema = StructType([StructField("chart", StringType()), StructField("row_count", LongType())])
    return store.spark.createDataFrame(sorted(counts.items()), schema)


CHART_INPUTS = ["tracks", "albums", "artists", "r_albums_tracks", "r_albums_artists",
                "r_artist_genre"]


def popularity_charts(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The charts job over a catalog folder: stores the clean catalog tables the charts
    read, then runs :func:`run_popularity_charts` on them."""
    store = _store(spark, store, "charts", root)
    store_catalog(Catalog(spark, root), store, CHART_INPUTS)
    return run_popularity_charts(store)


def track_similarity_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The similarity job: features, PCA, scaling and the distance of every pair of
    eligible feature rows of different tracks, stored as ``SimTrack`` (ori_track_id,
    sea_track_id, norm; a track with two eligible artists has two rows per partner).

    The pairs are the largest data of the whole application, so they are written where
    they are computed: one folder per tile of the first track (``ori_tile``, the hash
    tile of ``ori_track_id`` among ``tiles``), each file sorted by ori_track_id and norm. No
    shuffle moves the pairs; :func:`similar_tracks` reads one folder, pruned further by
    row-group statistics on ori_track_id.
    """
    store = _store(spark, store, "similarity", root)
    s = SimilarityInputs(spark, root)
    rows = s.scaled_columns
    tiles = s.tiles(rows, sim.ROWS_PER_SORTED_TILE)
    pairs = sim.pair_distances(rows, SCALED, tiles, keep_tile=True).select(
        F.lit(tiles).alias("tiles"), "ori_tile", "ori_track_id", "sea_track_id", "norm")
    store.replace(pairs.sortWithinPartitions(*SIMILARITY_ORDER), "SimTrack",
                  partition_by=["tiles", "ori_tile"])
    inputs = input_signature(spark, s.track_features)
    store.replace(spark.range(1).select(F.lit(inputs).alias("inputs")), "SimTrackInputs")
    return store.read("SimTrack").select("ori_track_id", "sea_track_id", "norm")


def stored_similarities(spark: SparkSession, root: str, store: TableStore | None = None) -> TableStore:
    """The store with ``SimTrack``; the similarity job runs only where it holds none for the
    present input files."""
    store = _store(spark, store, "similarity", root)
    inputs = input_signature(spark, SimilarityInputs(spark, root).track_features)
    complete = all(path_exists(spark, f"{store.path(name)}/_SUCCESS") for name in ("SimTrack", "SimTrackInputs"))
    if not complete or store.read("SimTrackInputs").first().inputs != inputs:
        track_similarity_job(spark, root, store)
    return store


def similar_tracks(store: TableStore, track_id: str) -> DataFrame:
    """The stored neighbours of one track, nearest first, from the one folder that can hold them."""
    tile = F.pmod(F.xxhash64(F.lit(track_id)), F.col("tiles")) == F.col("ori_tile")
    return store.read("SimTrack").where(tile & (F.col("ori_track_id") == track_id)).select(
        "ori_track_id", "sea_track_id", "norm").orderBy("norm", "sea_track_id")


def similarity_by_track_lookup(spark: SparkSession, root: str, track_id: str | None = None,
                               store: TableStore | None = None) -> DataFrame:
    """Stored neighbours of ``track_id``; without one, of the last track in binary order."""
    if track_id is None:
        track_id = SimilarityInputs(spark, root).complete_features.agg(F.max("track_id")).first()[0]
    return similar_tracks(stored_similarities(spark, root, store), track_id or "")


def online_recommendations(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The online job: take what the log topic has brought since the last run, and replace the
    ten tracks to offer each user next (stored as ``NextTracks``)."""
    heard = distinct_events(listening_events(spark, root))
    store = stored_similarities(spark, root, store)
    store.replace(next_tracks(heard, store.read("SimTrack")), "NextTracks")
    return store.read("NextTracks")


def user_taste_recommendations(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The taste job: learn users' tastes from all playlists, and offer each user ten tracks that none
    of their playlists holds.

    Stores the share of hidden tracks that the method finds, beside that of the most common tracks
    (``TasteHitShares``), the trained model (``TasteUsers`` and ``TasteTracks``, a vector for each)
    and the recommendations (``TasteRecommendations``).
    """
    store = _store(spark, store, "tastes", root)
    catalog = Catalog(spark, root)
    resolved = resolve_playlist_tracks(catalog.playlist, build_track_credits(catalog))
    store.replace(taste.number_pairs(resolved.select("user_id", "track_id").distinct()), "TastePairs")
    pairs = store.read("TastePairs")
    hidden, rest = taste.hide_pairs(pairs)
    store.replace(rest, "TasteTrainingPairs")
    rest = store.read("TasteTrainingPairs")
    store.replace(taste.hit_shares(hidden, rest, taste.new_tracks(*taste.learn_tastes(rest), rest)), "TasteHitShares")
    for name, factors in zip(("TasteUsers", "TasteTracks"), taste.learn_tastes(pairs)):
        store.replace(factors, name)
    store.replace(taste.new_tracks(store.read("TasteUsers"), store.read("TasteTracks"), pairs), "TasteRecommendations")
    return store.read("TasteRecommendations")


def index_catalog(spark: SparkSession, root: str, store: TableStore | None = None) -> TableStore:
    """Build the word index of the search documents: ``SearchDocuments``, by number, and ``SearchWords``, laid
    out by word and weight, so that a common word's entries spread over files."""
    store = _store(spark, store, "search", root)
    store.write_clustered(search.number_documents(build_search_documents(Catalog(spark, root))), "SearchDocuments", [("document", 1)])
    index = search.word_index(store.read("SearchDocuments"))
    store.write_clustered(index, "SearchWords", [("word", 1), ("weight", -1)], cut_keys=2)
    return store


def catalog_search(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The search job: index the search documents, and answer each text that people typed with the ten
    best-matching ones. Searches for the same words are answered once."""
    store = index_catalog(spark, root, store)
    typed = Catalog(spark, root).raw("typed").select("typed_id", F.array_sort(F.array_distinct(search.words("text"))).alias("words"))
    searches = typed.select("words").distinct().where(F.size("words") > 0).withColumn("search", F.col("words"))
    found = search.search(store.read("SearchWords"), searches)
    return typed.join(found, F.col("words") == F.col("search")).join(store.read("SearchDocuments").drop("words"), "document").select(
        "typed_id", "rank", "track_id", "album_id", "artist_id", "score")


def catalog_changes(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The change job: store what changed since last month's exports of tracks, albums and artists as
    ``CatalogChanges``, and apply that to last month's tables. Raises ``ValueError`` if the outcome
    is not this month's tables."""
    store, c = _store(spark, store, "changes", root), Catalog(spark, root)
    found = {name: changes.table_changes(c.raw(f"{name}_last_month"), c.raw(name)) for name in CLEANERS}
    rows = [t.select(F.lit(name).alias("catalog_table"), "id", "row_values", "copies") for name, t in found.items()]
    store.replace(rows[0].union(rows[1]).union(rows[2]), "CatalogChanges", partition_by=["catalog_table"])
    stored = store.read("CatalogChanges").select("catalog_table", "id", "row_values", "copies")
    for name in CLEANERS:
        new = c.raw(name)
        updated = changes.apply_changes(c.raw(f"{name}_last_month"), stored.where(F.col("catalog_table") == name), new.columns)
        if not changes.table_changes(updated, new).isEmpty():
            raise ValueError(f"the stored changes do not lead to this month's {name}")
    return stored


# The columns that name an item of each chart.
CHART_ITEMS = {
    "TopTracks": ["id"], "TopAlbums": ["id"], "AnnualTopAlbums": ["id"], "AnnualTopTracks": ["album_id", "track_id"],
    "FaveSingers": ["id"], "TopSingers": ["id"], "FaveGenres": ["genre"], "AnnualFaveGenres": ["genre", "releaseDate"],
}


def chart_history(spark: SparkSession, root: str, folder: str | None = None, previous: str = "last_month",
                  current: str = "this_month", compute: Collection[str] | None = None) -> DataFrame:
    """The chart-history job: the eight charts of two ingests, each stored under its own month
    below ``folder``, and how far each entry rose or fell.

    The previous ingest has its own tracks, albums and artists (``<table>_last_month``); the
    links between them serve both. ``compute`` names the months whose charts are computed and
    replaced, both by default; those of the other month are read as an earlier run stored them.
    """
    if unknown := set(compute or ()) - {previous, current}:
        raise ValueError(f"months to compute that are not compared: {', '.join(sorted(unknown))}")
    folder = folder or run_folder(spark, "chart-history", root)
    catalog, charted = Catalog(spark, root), {}
    for month, suffix in ((previous, "_last_month"), (current, "")):
        store = TableStore(spark, f"{folder}/{month}")
        if compute is None or month in compute:
            store_tables({name: catalog.raw(name + suffix if name in CLEANERS else name) for name in CHART_INPUTS}, store)
            run_popularity_charts(store)
        charted |= {(month, chart): store.read(chart) for chart in CHART_KEYS}
    return charts.chart_movement(charts.chart_places(charted, CHART_KEYS, CHART_ITEMS), previous, current)


def playlist_patterns_job(spark: SparkSession, root: str, store: TableStore | None = None,
                          min_support: float = patterns.MIN_SUPPORT,
                          min_confidence: float = patterns.MIN_CONFIDENCE,
                          show: int = 20) -> DataFrame:
    """The pattern job: baskets (saved as a reusable intermediate), frequent itemsets and
    association rules, both stored; prints ``show`` rows of each and returns the rules.

    Baskets are mined once; the rules are derived from the stored itemsets."""
    store = _store(spark, store, "patterns", root)
    catalog = Catalog(spark, root)
    plan = build_baskets(catalog)
    baskets = materialize(spark, store.path("_baskets"), lambda: plan,
                          query="playlist_baskets", source=catalog.root,
                          inputs=input_signature(spark, plan))
    model = patterns.fit_patterns(baskets, min_support, min_confidence)
    store.replace(patterns.frequent_itemsets(model), "FrequentItemsets")
    # Rules come from the stored itemsets: the model would mine the baskets again.
    rules = patterns.rules_from_itemsets(store.read("FrequentItemsets"), baskets.count(),
                                         min_confidence)
    store.replace(rules, "AssociationRules")
    if show:
        store.read("FrequentItemsets").orderBy(F.col("freq").desc(), "items").show(show, False)
        store.read("AssociationRules").orderBy(F.col("confidence").desc(), "antecedent",
                                               "consequent").show(show, False)
    return store.read("AssociationRules")


def _count_sql(name: str, sql: str, label: str = "table_name") -> str:
    return f"SELECT '{name}' AS {label}, (SELECT count(*) FROM ({sql.strip()}) q) AS row_count"


def _chart_counts_sql() -> str:
    from cadenza.plans import charts as c

    sources = {
        "TopTracks": c.TOP_TRACKS_SQL, "TopAlbums": c.TOP_ALBUMS_SQL,
        "AnnualTopAlbums": c.RECENT_TOP_ALBUMS_SQL, "AnnualTopTracks": c.RECENT_TOP_TRACKS_SQL,
        "FaveSingers": c.TOP_ARTISTS_BY_POPULARITY_SQL, "TopSingers": c.TOP_ARTISTS_BY_FOLLOWERS_SQL,
        "FaveGenres": c.GENRE_CHART_SQL, "AnnualFaveGenres": c.MONTHLY_GENRE_CHART_SQL,
    }
    return "\nUNION ALL\n".join(_count_sql(n, s, "chart") for n, s in sources.items())


def _ingest_counts_sql() -> str:
    from cadenza.plans import catalog as cat
    from cadenza.plans import cleaning as cl

    sources = {"tracks": cl.CLEAN_TRACKS_SQL, "albums": cl.CLEAN_ALBUMS_SQL,
               "artists": cl.CLEAN_ARTISTS_SQL, "search_documents": cat.SEARCH_DOCUMENTS_SQL}
    for name in schemas.RAW_TABLES:
        sources.setdefault(name, f"SELECT * FROM {name}")
    return "\nUNION ALL\n".join(_count_sql(n, s) for n, s in sources.items())


POPULARITY_CHARTS_SQL = _chart_counts_sql()
INGEST_CATALOG_SQL = _ingest_counts_sql()
