"""Resolve the skill taxonomy and extract skill mentions from postings."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.text import LOWER_ALPHANUMERIC
from signalmill.operators.execution import materialize, repartition_small_scan
from signalmill.operators.hierarchy import resolve_ancestors
from signalmill.operators.joins import broadcast_if_small
from signalmill.plans.hiring.postings import POSTINGS
from signalmill.sources.store import Store

POSTING_SKILLS = "hiring/posting_skills"
PROCESSED_SNAPSHOTS = "hiring/processed_sightings"

PATH_SEPARATOR = " > "
CONTEXT_WORDS = 5

# A match must not be adjacent to any of these characters, so 'c' does not match in 'c++' or 'music'.
# The mixed-case class also includes the Kelvin sign, which lowercases to 'k'.
_NAME_CHARACTER = f"[{LOWER_ALPHANUMERIC}+#]"
_NAME_CHARACTER_IN_ANY_CASE = (
    f"[{LOWER_ALPHANUMERIC}{string.ascii_uppercase}+#\N{KELVIN SIGN}]"
)

# A token spans from one possible start of a skill name to the next.
_WORD = f"(?s)(?=[^ ]){_NAME_CHARACTER_IN_ANY_CASE}*+.? *+"

# Number of hash buckets for first tokens. Bounds the broadcast size regardless of taxonomy size.
_SLOTS = 1 << 20


def get_skill_surface_forms(taxonomy: DataFrame) -> DataFrame:
    """Return (skill_id, skill_name, form) rows for the lowercased name and aliases of each active skill."""
    raw_forms = F.concat(F.array("node_name"), F.coalesce("aliases", F.array()))
    forms = F.array_distinct(F.transform(raw_forms, lambda form: F.trim(F.lower(form))))
    active_skills = taxonomy.filter((F.col("kind") == "skill") & F.col("is_active"))
    exploded = active_skills.select("node_id", "node_name", F.explode(forms)).toDF(
        "skill_id", "skill_name", "form"
    )
    return exploded.filter(F.col("form") != "")


def find_skill_mentions(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per surface form match, replacing ``description`` with the skill, ``place`` and ``snippet``.

    Tokens are prefiltered against the first token of each form, so snippets are built and joined to the forms
    only for candidates. Cost scales with text size rather than taxonomy size. Supports streaming postings.
    """
    forms = materialize(
        get_skill_surface_forms(taxonomy).withColumn(
            "first_word", _first_word(F.col("form"))
        )
    )
    bucket = F.hash("first_word").bitwiseAND(_SLOTS - 1).alias("slot")
    buckets = forms.groupBy(bucket).agg(
        (F.max(F.regexp_count("form", F.lit(_WORD))) + CONTEXT_WORDS).alias("reach")
    )
    passthrough_columns = [
        column for column in postings.columns if column != "description"
    ]
    candidate_tokens = (
        postings.select(
            *passthrough_columns,
            F.regexp_extract_all("description", F.lit(_WORD), 0).alias("words"),
        )
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .withColumn("first_word", _first_word(F.lower("word")))
        .select("*", bucket)
        .join(F.broadcast(buckets), "slot")
    )
    snippet = F.rtrim(
        F.array_join(F.slice("words", F.col("place") + 1, F.col("reach")), "")
    )
    snippets = candidate_tokens.select(
        *passthrough_columns, "place", "first_word", snippet.alias("snippet")
    )
    candidates = snippets.withColumn("lowered", F.lower("snippet")).join(
        broadcast_if_small(forms), "first_word"
    )
    next_char = F.substring("lowered", F.length("form") + 1, 1)
    mentions = candidates.filter(
        F.col("lowered").startswith(F.col("form")) & ~next_char.rlike(_NAME_CHARACTER)
    )
    return mentions.select(
        *passthrough_columns, "skill_id", "skill_name", "place", "snippet"
    )


def posting_skills(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per posting and mentioned skill, with the mention count and the first mention's snippet."""
    mentions = find_skill_mentions(
        postings.select("posting_key", "sighting_id", "description"), taxonomy
    )
    return mentions.groupBy("sighting_id", "skill_id", "skill_name", "posting_key").agg(
        F.count_distinct("place").cast("int").alias("frequency_mentioned"),
        F.min_by("snippet", "place").alias("context_snippet"),
    )


def extract_new_skills(store: Store, taxonomy: DataFrame) -> int:
    """Replace the stored skills of new or changed postings and return the number of postings processed."""
    pending = store.not_stored(
        PROCESSED_SNAPSHOTS,
        repartition_small_scan(store.read(POSTINGS)),
        ["sighting_id"],
    )
    if store.has(PROCESSED_SNAPSHOTS):
        pending = materialize(
            pending.select("posting_key", "sighting_id", "description")
        )
    store.upsert(
        POSTING_SKILLS,
        posting_skills(pending, taxonomy),
        ["posting_key"],
        cleared=pending,
    )
    return store.append(PROCESSED_SNAPSHOTS, pending.select("sighting_id")).count()


def demanded_skills(store: Store) -> DataFrame:
    """Join the extracted skills to their postings."""
    return (
        store.read(POSTING_SKILLS)
        .drop("posting_key")
        .join(store.read(POSTINGS), "sighting_id")
    )


def taxonomy_paths(taxonomy: DataFrame) -> DataFrame:
    """Return each node's root, depth, ancestors and full path; these are null for nodes in or below a cycle."""
    path_exprs = {
        "root_id": F.coalesce(F.get("ancestor_ids", 0), "node_id"),
        "depth": F.size("ancestor_ids"),
        "ancestor_ids": F.col("ancestor_ids"),
        "node_path": F.concat_ws(PATH_SEPARATOR, "ancestor_names", "node_name"),
    }
    columns = (
        F.when(~F.col("in_cycle"), expr).alias(name)
        for name, expr in path_exprs.items()
    )
    return (
        resolve_ancestors(taxonomy)
        .join(taxonomy, "node_id")
        .select("node_id", *columns, "in_cycle")
    )


def _first_word(text: Column) -> Column:
    """Extract the first token as a non-nullable column, so joins do not re-evaluate it in an inferred null filter."""
    return F.coalesce(
        F.regexp_extract(text, rf"(?s)\A(?:{_NAME_CHARACTER}+|.)", 0), F.lit("")
    )
