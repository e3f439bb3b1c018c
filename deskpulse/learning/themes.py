"""Find recurring themes in customer remarks without a keyword or stop word list.

A remark often covers several topics, so it is split into clauses and assigned the themes of those clauses. Each clause
is represented as an IDF-weighted word vector and linked to its highest-ranked similar clause. The connected components
form the themes. Each unigram and bigram has a leader: the most frequent clause containing it. Leaders are compared
first purely as an optimization; an exact similarity search then finds any missed matches. There is no cap on the number
of themes, words or comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    least,
    length,
    lit,
    log1p,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    trim,
    when,
    zip_with,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, words
from deskpulse.operators import ordered
from deskpulse.operators.components import connected_components, renamed
from deskpulse.operators.joins import join_lookup
from deskpulse.plans import current
from deskpulse.shared_folder import materialize, materialize_as_table
from deskpulse.sources.tables import HelpDesk

# Minimum number of mentions for a word or theme to count as recurring.
MIN_SUPPORT = 3
OTHER_THEME = "(other)"

# Greetings and courtesy phrases that carry no topic.
STOP_PHRASES = (
    "bonjour",
    "bonne journée",
    "cordialement",
    "gracias",
    "merci",
    "merci beaucoup",
    "thank you",
    "thanks",
)

# Minimum cosine similarity for two clauses to match.
_SIMILARITY_THRESHOLD = 0.5

# Threshold for the upper bound on squared cosine similarity. The tolerance keeps rounding errors from dropping ties.
_PREFIX_FILTER_THRESHOLD = _SIMILARITY_THRESHOLD**2 - 1e-9

# Factor by which the number of postings scanned per word grows with each pass of the exact search.
_PASS_GROWTH_FACTOR = 8

# Posting lists longer than this are split across tasks.
_POSTINGS_PER_SLICE = 1000

_CLAUSE_PATTERN = r"[^\s,.;:!?…()][^,.;:!?…()\r\n]*+"


def split_clauses(
    conversations: DataFrame, stop_phrases: Sequence[str] = STOP_PHRASES
) -> DataFrame:
    """Split each full remark into one row per distinct `wording`. `clause` holds only its distinct terms."""
    wordings = array_distinct(regexp_extract_all("text", lit(_CLAUSE_PATTERN), 0))
    return (
        conversations.filter(col("remark") != "")
        .withColumn("text", words.normalize_text("remark"))
        .select(
            "conversation_id",
            "week_start",
            "rating",
            explode(wordings).alias("wording"),
        )
        .withColumn("clause", array_join(words.distinct_terms("wording"), " "))
        .filter(~col("clause").isin("", *stop_phrases))
        .withColumn("clause_id", sha1("clause"))
    )


def vectorize(clauses: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Return each distinct clause with its `mentions` count, IDF-weighted `vector` and candidate theme `name`.

    Words below `min_support` do not indicate a theme, so they get the minimum weight and are omitted from the name.
    """
    shortest = trim(min_by("wording", struct(length("wording"), "wording"))).alias(
        "wording"
    )
    unique_clauses = materialize(
        clauses.groupBy("clause_id", "clause").agg(
            count("*").alias("mentions"), shortest
        )
    )
    terms = unique_clauses.select(
        "clause_id", "mentions", posexplode(split("clause", " ")).alias("place", "word")
    )
    is_recurring = F.sum("mentions") >= min_support
    weight = log1p(
        when(is_recurring, unique_clauses.count() / count("*")).otherwise(1.0)
    )
    weights = terms.groupBy("word").agg(
        weight.alias("weight"), is_recurring.alias("recurs")
    )
    entries = sort_array(
        collect_list(struct("place", "word", "weight", "recurs"))
    ).alias("entries")
    weighted = unique_clauses.join(
        join_lookup(terms, weights, "word").groupBy("clause_id").agg(entries),
        "clause_id",
    )

    recurring_words = array_join(
        F.filter("entries", lambda entry: entry["recurs"])["word"], " "
    )
    return weighted.select(
        "clause_id",
        "mentions",
        when(recurring_words.isin(col("clause"), ""), col("wording"))
        .otherwise(recurring_words)
        .alias("name"),
        map_from_arrays("entries.word", "entries.weight").alias("vector"),
    )


def _dot(left: str, right: str) -> Column:
    products = map_zip_with(left, right, lambda _word, x, y: coalesce(x * y, lit(0.0)))
    return aggregate(
        map_values(products), lit(0.0), lambda total, product: total + product
    )


def _clause_sort_key() -> Column:
    return struct(
        (-col("mentions")).alias("rarity"),
        size("vector").alias("size"),
        "name",
        "clause_id",
    )


def cluster(vectors: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Assign each clause to a `group` of similar clauses, with the same result as an all-pairs comparison.

    Each clause links to its highest-ranked similar clause. One with at least `min_support` mentions is a theme on its
    own and never links to a lower-ranked clause, so a rare sentence covering two topics cannot merge their themes.
    """
    ranked = ordered.scan(
        vectors.withColumn("all", lit(True)),
        ["all"],
        [_clause_sort_key()],
        rank=ordered.row_index(),
    )
    ranked = materialize_as_table(ranked.drop("all"))
    self_matches = (
        ranked.filter(col("mentions") >= min_support)
        .select("rank", "rank")
        .toDF("source", "target")
    )
    best_matches = _update_best_matches(
        self_matches, _generate_leader_pairs(ranked), ranked
    )
    components = connected_components(_refine_matches(best_matches, ranked))
    return renamed(ranked.withColumnRenamed("rank", "group"), "group", components)


def _generate_leader_pairs(ranked: DataFrame) -> DataFrame:
    unigrams = map_keys("vector")
    bigrams = zip_with(
        unigrams,
        F.slice(unigrams, 2, size(unigrams)),
        lambda x, y: concat(x, lit(" "), y),
    )
    terms = ranked.select(
        col("rank").alias("source"), explode(concat(unigrams, bigrams)).alias("term")
    )
    leaders = terms.groupBy("term").agg(F.min("source").alias("target"))
    return (
        join_lookup(terms, leaders, "term", how="inner")
        .filter("target < source")
        .select("source", "target")
    )


def _update_best_matches(
    best_matches: DataFrame, pairs: DataFrame, ranked: DataFrame
) -> DataFrame:
    """Return the highest-ranked `target` per `source` among its current match and the similar candidates in `pairs`."""
    vectors = ranked.select("rank", "vector")
    vector_pairs = join_lookup(
        pairs.distinct(), vectors.toDF("source", "vector"), "source", how="inner"
    )
    vector_pairs = join_lookup(
        vector_pairs, vectors.toDF("target", "other"), "target", how="inner"
    )
    cosine = _dot("vector", "other") / sqrt(
        _dot("vector", "vector") * _dot("other", "other")
    )
    new_matches = vector_pairs.filter(cosine >= _SIMILARITY_THRESHOLD).select(
        "source", "target"
    )
    return materialize_as_table(
        best_matches.union(new_matches)
        .groupBy("source")
        .agg(F.min("target").alias("target"))
    )


def _build_prefix_index(ranked: DataFrame) -> DataFrame:
    """Build an inverted index of clause prefixes. `place` is a clause's position, by rank, in the word's posting list.

    Words are ordered from rare to common, and `rest` is the fraction of a vector's squared norm from this word onward.
    The squared cosine similarity of two clauses is at most the product of their `rest` values at the first shared word.
    """
    terms = ranked.select("rank", explode("vector").alias("word", "weight"))
    terms = join_lookup(
        terms, terms.groupBy("word").agg(count("*").alias("holders")), "word"
    )
    clause_window = Window.partitionBy("rank")
    squared_norm = F.sum(col("weight") * col("weight"))
    suffix_share = squared_norm.over(
        clause_window.orderBy(desc("holders"), "word")
    ) / squared_norm.over(clause_window)
    prefixes = terms.withColumn("rest", suffix_share).filter(
        (col("holders") > 1) & (col("rest") >= _PREFIX_FILTER_THRESHOLD)
    )
    return ordered.scan(
        prefixes.select("word", "rank", "rest"),
        ["word"],
        ["rank"],
        place=ordered.row_index(),
    )


def _is_viable_candidate(rank: str, suffix_share: str) -> Column:
    """Check whether a candidate passes the prefix filter and outranks the posting's current `target`, if any."""
    outranks_target = col("target").isNull() | (col(rank) < col("target"))
    return outranks_target & (
        col("rest") * col(suffix_share) >= _PREFIX_FILTER_THRESHOLD
    )


def _refine_matches(best_matches: DataFrame, ranked: DataFrame) -> DataFrame:
    """Refine `best_matches` until no clause is similar to one that outranks its current target.

    Posting lists are scanned in rank order, in growing batches. A clause is pruned only when no remaining candidate
    could improve its match, so large groups of near-duplicates are resolved without generating all pairs.
    """
    postings = materialize_as_table(_build_prefix_index(ranked))
    probes = postings.select("word", col("rank").alias("source"), "rest")
    start, batch_size = 0, _PASS_GROWTH_FACTOR
    while True:
        remaining = postings.filter(col("place") >= start)
        word_stats = remaining.groupBy("word").agg(
            F.min("rank").alias("first_rank"),
            F.max("rest").alias("largest_rest"),
            ceil(least(count("*"), lit(batch_size)) / _POSTINGS_PER_SLICE).alias(
                "slices"
            ),
        )
        probes = join_lookup(
            probes.select("word", "source", "rest"), best_matches, "source"
        )
        probes = materialize_as_table(
            join_lookup(probes, word_stats, "word", how="inner").filter(
                _is_viable_candidate("first_rank", "largest_rest")
            )
        )
        if probes.isEmpty():
            return best_matches

        candidates = remaining.filter(col("place") < start + batch_size).select(
            "word",
            floor((col("place") - start) / _POSTINGS_PER_SLICE).alias("slice"),
            "rank",
            col("rest").alias("other_rest"),
        )
        slice_ids = explode(sequence(lit(0), col("slices") - 1))
        pairs = probes.withColumn("slice", slice_ids).join(
            candidates, ["word", "slice"]
        )
        pairs = pairs.filter(
            (col("rank") != col("source")) & _is_viable_candidate("rank", "other_rest")
        )
        best_matches = _update_best_matches(
            best_matches, pairs.select("source", col("rank").alias("target")), ranked
        )
        start = start + batch_size
        batch_size = batch_size * _PASS_GROWTH_FACTOR


def summarize_weekly_themes(
    conversations: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the remark count and mean rating per week and theme.

    Each cluster with at least `min_support` mentions is a theme, numbered by descending support and named after its
    most frequent clause. The remaining clauses are reported together as theme 0.
    """
    clauses = materialize(split_clauses(conversations))
    members = materialize(cluster(vectorize(clauses, min_support), min_support))
    groups = members.groupBy("group").agg(
        F.sum("mentions").alias("support"), F.min(_clause_sort_key()).alias("first")
    )
    themes = ordered.scan(
        groups.filter(col("support") >= min_support).withColumn("all", lit(True)),
        ["all"],
        [-col("support"), "first"],
        larger=ordered.row_index(),
    ).select(
        "group",
        (col("larger") + 1).cast("int").alias("theme_id"),
        col("first.name").alias("theme"),
    )
    return (
        join_lookup(
            clauses,
            join_lookup(members.select("clause_id", "group"), themes, "group"),
            "clause_id",
        )
        .fillna({"theme_id": 0, "theme": OTHER_THEME})
        .select("week_start", "theme_id", "theme", "conversation_id", "rating")
        .distinct()
        .groupBy("week_start", "theme_id", "theme")
        .agg(
            count("*").alias("remarks"),
            count("rating").alias("rated"),
            avg("rating").alias("avg_rating"),
        )
    )


@job
def remark_themes(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Report recurring themes in remarks on the team's conversations, with weekly volume and mean rating."""
    conversations = current.get_dated_team_conversations(
        HelpDesk(spark, data_dir), fields.rating(), fields.remark()
    )
    return summarize_weekly_themes(conversations, min_support)
