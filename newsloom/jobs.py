"""Ready-to-run jobs over a folder of tables, one function per job.

Each function takes a session and the folder holding the tables
(``articles.parquet``, ``arrivals.parquet``, ...) and returns the job's result
as a DataFrame. Jobs that write (store snapshots, exports, messages, stream
state) write under a fresh run folder inside the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

The run time is ``DEFAULT_AS_OF_MS`` and the rule constants are
``RecommendParams()``; the underlying functions in ``plans`` and
``operators`` take both as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import DEFAULT_AS_OF_MS, DEFAULTS, SHORT_LOOKBACK_MS, RecommendParams
from newsloom.functions.articles import tag_list, utf16_length
from newsloom.functions.hashing import bit_distance, parse_hex64
from newsloom.operators import (duplicates, excerpts, filters, fingerprints, pages, quality, ranking, reprints, sites,
                                store, tagging, trends)
from newsloom.operators.sizes import broadcast_if_small
from newsloom.plans import backfill, page_import, recommend as plan, refresh, stories, tag_index, thresholds
from newsloom.session import run_dir
from newsloom.sources import schemas, writers
from newsloom.sources.day_store import DayStore
from newsloom.sources.readers import read_articles as scan_articles
from newsloom.sources.readers import read_named, table_path, to_article_view
from newsloom.sources.writers import write_run_partition, write_table

AS_OF = DEFAULT_AS_OF_MS


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "articles")


def _inputs(spark: SparkSession, data_dir: str, params: RecommendParams = DEFAULTS) -> plan.RunInputs:
    return plan.prepare(_raw(spark, data_dir), AS_OF, params)


def _plain_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("anchor_id", "candidate_id", "score")


# --- scans and filters ----------------------------------------------------

def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed working rows of the store, created within the 18-day lookback."""
    return scan_articles(spark, table_path(data_dir, "articles"), AS_OF, DEFAULTS.lookback_ms)


def within_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids created within the lookback before the run time."""
    view = to_article_view(_raw(spark, data_dir))
    kept = filters.within_lookback(view, AS_OF, DEFAULTS.lookback_ms)
    return kept.select(F.col("id").alias("_id"), F.col("created_ms").alias("gmtCreated")) \
        .dropDuplicates(["_id"])


def eligible_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the wanted type that carry a tags field."""
    view = to_article_view(_raw(spark, data_dir))
    kept = filters.eligible_articles(view, DEFAULTS.kind)
    return kept.select(F.col("id").alias("_id"), F.col("kind").alias("newsType")) \
        .dropDuplicates(["_id"])


def select_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh corpus articles that still lack a recommendation list."""
    return _inputs(spark, data_dir).anchors.select(
        F.col("id").alias("anchor_id"), F.col("created_ms").alias("gmtCreated"))


def parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tags of every article, with categories and type."""
    raw = _raw(spark, data_dir)
    return raw.select("_id", tag_list(F.col("debugInfo.tags")).alias("tags"),
                      "categoryIds", "newsType").dropDuplicates(["_id"])


# --- scoring ----------------------------------------------------------------

def tag_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor-corpus pair sharing a tag, with its overlap score."""
    return _plain_pairs(plan.scored_pairs(_inputs(spark, data_dir)))


def drop_self_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs without an article paired with itself."""
    return _plain_pairs(filters.drop_self_pairs(plan.scored_pairs(_inputs(spark, data_dir))))


def drop_reserved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs in which neither id carries the reserved prefix."""
    return _plain_pairs(filters.drop_reserved_ids(plan.scored_pairs(_inputs(spark, data_dir)),
                                                  DEFAULTS.reserved_prefix))


def score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs similar enough to recommend yet not near-duplicates (2.9 to 60.1, inclusive)."""
    inputs = _inputs(spark, data_dir)
    return _plain_pairs(filters.score_band(plan.pruned_pairs(inputs), DEFAULTS.band_lo,
                                           DEFAULTS.band_hi))


def drop_blocked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band pairs in which neither side sits in a blocked category."""
    return _plain_pairs(plan.recommendable_pairs(_inputs(spark, data_dir)))


def prune_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs without self pairs or reserved ids, at or above the minimum score."""
    pairs = plan.scored_pairs(_inputs(spark, data_dir))
    return _plain_pairs(filters.prune_pairs(pairs, DEFAULTS.band_lo, DEFAULTS.reserved_prefix))


def ranked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scored pairs numbered by score, with the candidate's categories."""
    inputs = _inputs(spark, data_dir)
    return ranking.ranked_pairs(_plain_pairs(plan.scored_pairs(inputs)),
                                inputs.corpus.select("id", "category_ids"))


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each anchor's ten best remaining pairs, ranked by score then candidate id."""
    return plan.top_pairs(_inputs(spark, data_dir))


def diversify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top candidates after skipping those too similar to one already kept."""
    return plan.diversified(_inputs(spark, data_dir))


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten varied recent articles per fresh article, best first."""
    return plan.recommend(_inputs(spark, data_dir))


def recommend_short_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendation with the 8-hour corpus window used outside production."""
    params = RecommendParams(lookback_ms=SHORT_LOOKBACK_MS)
    return plan.recommend(_inputs(spark, data_dir, params))


def collect_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered item list per anchor with at least one recommendation."""
    return plan.recommendation_lists(_inputs(spark, data_dir)).select("anchor_id", "items")


def pair_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor, its pairs counted by rule branch: weak, band, ignored, duplicate, blocked."""
    return plan.pair_branch_counts(_inputs(spark, data_dir))


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus articles and anchors per tag: the hot tags that size the tag join."""
    return plan.tag_popularity(_inputs(spark, data_dir))


def story_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent articles grouped into stories by their tags: size, time span and lead article."""
    return stories.story_digest(_inputs(spark, data_dir))


# --- tags and categories ------------------------------------------------------

def extract_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most telling words of each article; the next store snapshot, with
    them as tags where an article had none, is written beside them."""
    work = run_dir(spark, "extract_tags")
    write_table(remove_stop_words(spark, data_dir), f"{work}/terms")
    write_table(tagging.extract_tags(spark.read.parquet(f"{work}/terms"), k), f"{work}/tags")
    extracted = spark.read.parquet(f"{work}/tags")
    write_table(tagging.fill_missing_tags(_raw(spark, data_dir), extracted), f"{work}/store")
    return extracted


def category_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each tag marks each category, by the chi-square statistic."""
    return tagging.category_tags(tagging.tagged_articles(_raw(spark, data_dir)))


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category that its tags suggest for each tagged article without one."""
    return tagging.fill_categories(tagging.tagged_articles(_raw(spark, data_dir))).withColumnRenamed("id", "_id")


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten tags that rose most above what the week before would lead one to expect."""
    view = to_article_view(_raw(spark, data_dir)).where((F.col("kind") == DEFAULTS.kind) & F.col("created_ms").isNotNull())
    tagged = filters.parse_tags(view).where(F.size("tags") > 0).select("id", "created_ms", "tags").dropDuplicates(["id"])
    return trends.trending_tags(tagged)


# --- duplicates -------------------------------------------------------------

def attach_content_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned pairs with the UTF-16 content length of both sides."""
    return plan.with_content_lengths(plan.pruned_pairs(_inputs(spark, data_dir), with_lengths=True))


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate pairs (score above 75) with both lengths and the losing side."""
    return plan.duplicate_pairs(_inputs(spark, data_dir))


def duplicate_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles whose publish time a run back-dates: the shorter side of each near-duplicate pair."""
    return plan.duplicate_losers(_inputs(spark, data_dir))


# --- store updates and messages ----------------------------------------------

def _day_store(spark: SparkSession, data_dir: str, work: str) -> DayStore:
    """The articles as a store kept by creation day, in the folder of a run."""
    articles = DayStore(spark, f"{work}/store")
    articles.fill(store.distinct_articles(_raw(spark, data_dir)))
    return articles


def append_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store with new lists stored; only the days of their articles are rewritten."""
    work = run_dir(spark, "append_recommendations")
    articles = _day_store(spark, data_dir, work)
    write_table(plan.recommendation_lists(plan.prepare(articles.articles(), AS_OF)), f"{work}/lists")
    lists = spark.read.parquet(f"{work}/lists")
    articles.update(lists.select(F.col("anchor_id").alias("_id")), lambda rows: store.append_recommendations(
        rows, broadcast_if_small(lists, refresh.BROADCAST_LISTS)), AS_OF - DEFAULTS.lookback_ms)
    return articles.articles().select("_id", "recList")


def apply_demotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store with duplicate losers back-dated; only the days of the losers are rewritten."""
    work = run_dir(spark, "apply_demotions")
    articles = _day_store(spark, data_dir, work)
    write_table(plan.duplicate_losers(plan.prepare(articles.articles(), AS_OF)), f"{work}/losers")
    losers = spark.read.parquet(f"{work}/losers")
    demote = lambda rows: store.apply_demotions(rows, broadcast_if_small(losers), AS_OF, DEFAULTS.backdate_ms)
    articles.update(losers.select(F.col("loser_id").alias("_id")), demote, AS_OF - DEFAULTS.lookback_ms)
    return demote(articles.articles().select("_id", "pubtime")).select("_id", "pubtime", "demoted")


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per anchor with items, sent to a message folder."""
    messages = store.build_messages(plan.recommendation_lists(_inputs(spark, data_dir)))
    out = run_dir(spark, "messages")
    writers.publish_messages(messages, AS_OF, path=out)
    return spark.read.schema("key string, value string").json(out).select("key", "value")


def refresh_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run on a store kept by creation day; returns the store after it."""
    work = run_dir(spark, "refresh")
    return refresh.refresh_days(_day_store(spark, data_dir, work), work, AS_OF, DEFAULTS).store


def export_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refreshed store written whole to another table, read back."""
    target = run_dir(spark, "export")
    write_table(refresh_articles(spark, data_dir), target)
    return spark.read.schema(schemas.RAW_ARTICLE).parquet(target)


def write_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's pruned pairs, written to a folder partitioned by run."""
    pairs = plan.scored_pairs(_inputs(spark, data_dir))
    pruned = filters.prune_pairs(pairs, DEFAULTS.band_lo, DEFAULTS.reserved_prefix)
    out = run_dir(spark, "scored_pairs")
    write_run_partition(refresh.with_run_column(pruned, AS_OF), out)
    back = spark.read.parquet(out).where(F.col("run") == F.lit(AS_OF))
    return back.select(F.col("run").cast("bigint").alias("run"), "anchor_id", "candidate_id", "score")


def replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages rebuilt from stored lists for the requested ids, sent to a message folder."""
    messages = store.replay_messages(_raw(spark, data_dir), read_named(spark, data_dir, "replay_ids"))
    out = run_dir(spark, "replayed_messages")
    write_table(messages, out, fmt="json")
    return spark.read.schema("key string, value string").json(out)


def merge_arrivals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The store after applying the feed: newest delivery wins, lists kept.

    The feed is read as a stream with a checkpoint, so a stopped merge
    resumes after the last merged delivery when it is given the same ``work``
    folder again (by default a fresh one); each run writes a snapshot.
    """
    from newsloom.streaming import merge
    work = work or run_dir(spark, "merge_arrivals")
    return merge.run_merge_stream(spark, table_path(data_dir, "articles"), data_dir, work,
                                  feed_pattern="arrivals.parquet")


def refresh_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the store, then run the whole refresh on the result."""
    work = run_dir(spark, "refresh_after_merge")
    merged = store.merge_arrivals(store.distinct_articles(_raw(spark, data_dir)),
                                  read_named(spark, data_dir, "arrivals"))
    write_table(merged, f"{work}/merged")
    result = refresh.run_refresh(spark, f"{work}/merged", f"{work}/store", work, AS_OF, DEFAULTS)
    return result.store


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles, new or changed, that merging the feed and refreshing the store would write."""
    return refresh.refresh_changes(_raw(spark, data_dir), read_named(spark, data_dir, "arrivals"),
                                   run_dir(spark, "refresh_changes"), AS_OF, DEFAULTS)


def deduplicate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed reduced to each article's first delivery."""
    firsts = store.first_deliveries(read_named(spark, data_dir, "arrivals"))
    return firsts.select("_id", "offset", "arrived_at", "gmtCreated")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deliveries that came too late for their article ever to get a list."""
    firsts = store.first_deliveries(read_named(spark, data_dir, "arrivals"))
    return store.late_arrivals(firsts, DEFAULTS.fresh_ms)


# --- quality -----------------------------------------------------------------

def validate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the job cannot use, by reason, written to a quarantine table."""
    out = run_dir(spark, "quarantine")
    write_table(quality.validate_articles(_raw(spark, data_dir)), out)
    return spark.read.parquet(out)


def audit_stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lists that break the rules a run follows, one row per problem."""
    return quality.audit_stored_lists(_raw(spark, data_dir), DEFAULTS.band_lo, DEFAULTS.band_hi,
                                      DEFAULTS.top_k)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A handful of counts of one run, for monitoring.

    All scored pairs are counted as they are made; only those that lists and
    demotions come from are written.
    """
    inputs = _inputs(spark, data_dir)
    out = run_dir(spark, "run_report")
    write_table(plan.wanted_pairs(inputs, duplicates=True), out)
    return plan.run_report(inputs, plan.scored_pairs(inputs), spark.read.parquet(out))


# --- fingerprints --------------------------------------------------------------

def _article_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.distinct_articles(_raw(spark, data_dir).select("_id", "content")).withColumnRenamed("_id", "id")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-token counts of each article's content."""
    return fingerprints.term_counts(_article_docs(spark, data_dir))


def hash_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-bit SimHash token hash of every distinct content token."""
    docs = _raw(spark, data_dir).select(F.col("_id").alias("id"), "content")
    return fingerprints.hash_tokens(fingerprints.term_counts(docs))


def _article_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content fingerprints of every article id."""
    return fingerprints.text_fingerprints(_raw(spark, data_dir).select(F.col("_id").alias("id"), "content"))


def simhash_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 64-bit SimHash fingerprint per article from its token counts."""
    return _article_prints(spark, data_dir)


def filtered_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints over the tokens left after removing stop words (copies
    of an id need no deduplication, as in the unfiltered fingerprints)."""
    docs = _raw(spark, data_dir).select(F.col("_id").alias("id"), "content")
    terms = fingerprints.term_counts(docs)
    kept = fingerprints.remove_stop_words(terms, read_named(spark, data_dir, "stop_words"))
    return fingerprints.simhash_fingerprints(fingerprints.with_token_hashes(kept))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-article term counts without the listed stop words."""
    terms = fingerprints.term_counts(_article_docs(spark, data_dir))
    return fingerprints.remove_stop_words(terms, read_named(spark, data_dir, "stop_words"))


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list as a set, exactly as stored."""
    return fingerprints.load_stop_words(read_named(spark, data_dir, "stop_words"))


def _supplied_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "doc_prints")


def fingerprint_distances(spark: SparkSession, data_dir: str, probe: int = 0) -> DataFrame:
    """Bit distance of each supplied fingerprint from a probe, and from its hex form."""
    p = _supplied_prints(spark, data_dir)
    return p.select(
        "newsId",
        bit_distance(F.col("fingerprint"), F.lit(probe).cast("bigint")).alias("distance"),
        bit_distance(F.col("fingerprint"), parse_hex64(F.col("fingerprint_hex"))).alias("hex_distance"))


def fingerprint_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four 16-bit bands of every supplied fingerprint, used as lookup keys."""
    p = _supplied_prints(spark, data_dir).select(F.col("newsId").alias("id"), "fingerprint")
    return fingerprints.fingerprint_bands(p, 3).select(
        F.col("id").alias("newsId"), F.col("band").cast("int").alias("band"), "value")


def hamming_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of supplied fingerprints at most three bits apart."""
    p = _supplied_prints(spark, data_dir).select(F.col("newsId").alias("id"), "fingerprint")
    return fingerprints.hamming_join(p, 3)


def article_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of articles whose content fingerprints are at most three bits apart."""
    return fingerprints.hamming_join(_article_prints(spark, data_dir), 3)


def verify_supplied_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied fingerprints next to the ones computed from content."""
    supplied = _supplied_prints(spark, data_dir).where(F.col("fingerprint").isNotNull())
    wanted = broadcast_if_small(supplied.select(F.col("newsId").alias("id")))
    docs = _raw(spark, data_dir).select(F.col("_id").alias("id"), "content").join(wanted, "id", "left_semi")
    computed = fingerprints.text_fingerprints(docs).select(F.col("id").alias("newsId"),
                                                           F.col("fingerprint").alias("computed"))
    return supplied.join(computed, "newsId").select(
        "newsId", F.col("fingerprint").alias("supplied"), "computed",
        bit_distance(F.col("fingerprint"), F.col("computed")).alias("distance"))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate clusters: components of the article near-duplicate links."""
    return fingerprints.duplicate_clusters(_article_prints(spark, data_dir), 3)


def cluster_demotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clustered article, whether it is its near-duplicate cluster's keeper
    (the longest body) or one of the copies to demote."""
    clusters = fingerprints.duplicate_clusters(_article_prints(spark, data_dir), 3)
    lengths = _raw(spark, data_dir).select(
        F.col("_id").alias("id"), utf16_length(F.col("content")).alias("length")).dropDuplicates(["id"])
    return duplicates.cluster_demotions(clusters, lengths)


def demotion_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each tag-score threshold would tell real text copies."""
    return thresholds.demotion_thresholds(_inputs(spark, data_dir), _article_prints(spark, data_dir))


def shortened_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that are shortened copies of a fuller one, with the fullest version."""
    return excerpts.shortened_copies(_raw(spark, data_dir).select(F.col("_id").alias("id"), "content"))


def page_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose visible text has SimHash fingerprints within three bits."""
    web = read_named(spark, data_dir, "web_pages")
    docs = pages.strip_markup(web).select(F.col("page_id").alias("id"), F.col("text"))
    return fingerprints.hamming_join(fingerprints.text_fingerprints(docs, "text"), 3).select(
        F.col("left_id").alias("left_page"), F.col("right_id").alias("right_page"), "distance")


# --- page text -------------------------------------------------------------------

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "web_pages")


def flag_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's HTML holds a markup-special character."""
    return pages.flag_markup(_pages(spark, data_dir))


def escape_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page HTML with markup-special characters escaped as entities."""
    return pages.escape_markup(_pages(spark, data_dir))


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page HTML without any tag; script bodies and entities stay as text."""
    return pages.strip_markup(_pages(spark, data_dir))


def strip_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page HTML without opening tags whose name starts with ``p``."""
    return pages.strip_tag(_pages(spark, data_dir), "p")


def rewrite_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page HTML with each image tag replaced by its source between markers."""
    return pages.rewrite_tag(_pages(spark, data_dir))


def blank_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page HTML with square and lenticular brackets and hash signs blanked."""
    return pages.blank_brackets(_pages(spark, data_dir))


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page HTML with brackets, punctuation, spaces, ASCII word characters and Chinese numerals blanked."""
    return pages.normalize_titles(_pages(spark, data_dir))


def strip_parentheticals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page HTML without parenthesised asides, ASCII first, then full-width."""
    return pages.strip_parentheticals(_pages(spark, data_dir))


def clean_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain page text keeping image sources as markers, without tags or asides."""
    return pages.clean_page_text(_pages(spark, data_dir))


def image_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image URLs of each page in page order."""
    return pages.image_sources(_pages(spark, data_dir))


def import_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One new article for each group of near-copies among the pages, with tags and images.

    The articles are written in the store's layout, ready to be added to it.
    """
    work = run_dir(spark, "import_pages")
    write_table(page_import.kept_pages(_pages(spark, data_dir)), f"{work}/kept")
    kept = spark.read.parquet(f"{work}/kept")
    write_table(page_import.page_terms(kept, read_named(spark, data_dir, "stop_words")), f"{work}/terms")
    extracted = tagging.extract_tags(spark.read.parquet(f"{work}/terms"))
    write_table(page_import.imported_pages(kept, extracted), f"{work}/pages")
    imported = spark.read.parquet(f"{work}/pages")
    write_table(page_import.as_articles(imported, AS_OF), f"{work}/articles")
    return imported.drop("tags_json")


# --- sentence index ------------------------------------------------------------

def trace_reprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which articles repeat sentences that another carried first, and how much of their text that is."""
    return reprints.trace_reprints(read_named(spark, data_dir, "sightings"))


def rank_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """News sites ranked by how much other sites repeat what they carried first."""
    return sites.rank_sites(read_named(spark, data_dir, "sightings"))


def _sentence_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.update_sentence_index(
        store.sentence_entries(read_named(spark, data_dir, "sentence_index")),
        read_named(spark, data_dir, "sightings"))


def update_sentence_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sightings into the index; the nested index is written back."""
    entries = _sentence_entries(spark, data_dir)
    out = run_dir(spark, "sentence_index")
    write_table(store.nest_sentence_index(entries), out)
    return store.sentence_entries(spark.read.schema(schemas.SENTENCE_INDEX).parquet(out))


def approx_distinct_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sentences per index key, counted cheaply at scale."""
    return store.distinct_sentence_counts(_sentence_entries(spark, data_dir))


# --- other batch jobs ------------------------------------------------------------

def recommend_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists every past article without one would have got while fresh."""
    return backfill.recommend_backfill(_raw(spark, data_dir), DEFAULTS)


def approx_similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely near-duplicate article pairs from a MinHash index over tags."""
    return tag_index.approx_similar_articles(_raw(spark, data_dir), AS_OF, DEFAULTS)


# --- streams ----------------------------------------------------------------------

def recommend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists stored by scoring feed arrivals as they come, each list once."""
    from newsloom.streaming import recommend as stream
    work = run_dir(spark, "recommend_stream")
    return stream.run_recommend_stream(spark, table_path(data_dir, "articles"),
                                       data_dir, work, DEFAULTS,
                                       feed_pattern="arrivals.parquet")


def demote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles demoted as near-duplicates while the feed arrives, at their first demotion."""
    from newsloom.streaming import recommend as stream
    work = run_dir(spark, "demote_stream")
    return stream.run_demote_stream(spark, table_path(data_dir, "articles"),
                                    data_dir, work, DEFAULTS,
                                    feed_pattern="arrivals.parquet")


def near_duplicate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed arrivals whose content nearly duplicates a stored or earlier-arrived article."""
    from newsloom.streaming import near_duplicates as stream
    work = run_dir(spark, "near_duplicate_stream")
    return stream.run_near_duplicate_stream(spark, table_path(data_dir, "articles"),
                                            data_dir, work,
                                            feed_pattern="arrivals.parquet")


def sentence_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence index after merging streamed sightings, one row per (key, sentence)."""
    from newsloom.streaming import sentences as stream
    work = run_dir(spark, "sentence_index_stream")
    return stream.run_sentence_index_stream(spark, table_path(data_dir, "sentence_index"),
                                            data_dir, work,
                                            sightings_pattern="sightings.parquet")
