"""Pseudonymization of PII with realistic surrogates, using only DataFrame operations.

Entities map one-to-one to surrogates across the corpus, so mentions of the same person or account
stay linked and distinct entities stay distinct.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    upper,
    when,
)

from basketlens.frames import union_all, unique_column_name
from basketlens.llm.entity_kinds import (
    ENTITY_HANDLERS,
    LABELLED_SECRET_PATTERN,
    PATTERNS,
    SECRET_LABEL_PATTERN,
    START,
    SeededRandom,
    EntityHandler,
    interleave,
)
from basketlens.llm.person_names import (
    FAMILY,
    FEMALE,
    FEMALE_FAMILY,
    MALE,
    NAME_KINDS,
    WORD_END,
    WORD_START,
    full_name_pattern,
    classify_name,
    extract_name_words,
    extract_titled_given_names,
)
from basketlens.llm.steps import checkpoint_and_free_shuffles, checkpoint_final_result
from basketlens.operators.joins import splittable_join

ATTEMPTS_PER_PASS = 16
MAX_PASSES = 24

# All structured PII except uppercase-only keys has one of these characters in or right after its
# first word. Checking for them first rejects plain words without trying each pattern.
TRIGGER_CHARS = r"\d@:="
TRIGGER_LOOKAHEAD = rf"(?=[^\s{TRIGGER_CHARS}]{{0,256}}+ ?[{TRIGGER_CHARS}]|A[KS]IA)"
STRUCTURED_PII_PATTERN = f"{START}{TRIGGER_LOOKAHEAD}(?:{'|'.join([*PATTERNS.values(), LABELLED_SECRET_PATTERN])})"


def replace_personal_data(
    docs: DataFrame, secret_key: str, text_col: str = "text"
) -> DataFrame:
    """Replace PII throughout each text with surrogates and add the count as ``n_replaced``.

    Covers e-mail addresses, phone numbers, IP addresses, payment cards and IBANs with valid check
    digits, social security numbers, keys and labelled secrets, English street addresses with a
    house number, and names that have a title or begin with a common given name. Standalone parts
    of such a name are also replaced within the same document. Surrogates preserve the mention's
    format, case and script, and a name's gender. Keep ``secret_key`` private: anyone who has it
    can verify guesses of the original values.

    Null, empty and PII-free texts pass through unchanged and are never shuffled. No id column is
    required: duplicate rows are preserved and get identical texts, and empty input gives an empty
    result. An existing ``n_replaced`` column is overwritten, and all others are kept.
    """
    row_col = unique_column_name(docs, "row")
    edits_col = unique_column_name(docs, "edits")
    text = col(text_col)
    has_mention = coalesce(_has_mention(text), lit(False))
    flagged_docs = docs.filter(has_mention).withColumn(
        row_col, monotonically_increasing_id()
    )
    flagged_docs = checkpoint_and_free_shuffles(flagged_docs, "documents-with-mentions")

    texts = flagged_docs.select(col(row_col).alias("row"), text.alias("text"))
    mentions = checkpoint_final_result(
        docs.sparkSession,
        lambda: _reconcile_given_names(find_mentions(texts)),
        "mentions",
    )
    surrogates = assign_surrogates(mentions.select("kind", "identity"), secret_key)
    formatted = _dispatch_by_kind(
        lambda handler: handler.dress(col("surrogate"), col("mention"))
    )
    replacement = concat(
        "label", coalesce(when(isnotnull("surrogate"), formatted), "mention")
    )
    replacements = sort_array(collect_list(struct("place", "piece")))["piece"]
    edits_by_row = (
        splittable_join(mentions, surrogates, "kind", "identity")
        .withColumn("piece", replacement)
        .groupBy(col("row").alias(row_col))
        .agg(
            struct(
                replacements.alias("pieces"), count("surrogate").alias("count")
            ).alias(edits_col)
        )
    )

    unmatched_spans = split(text, _mention_pattern(_extract_full_names(text)))
    rewritten_docs = flagged_docs.join(edits_by_row, row_col, "left").withColumns(
        {
            text_col: coalesce(
                interleave(unmatched_spans, col(edits_col)["pieces"]), text
            ),
            "n_replaced": coalesce(col(edits_col)["count"], lit(0)),
        }
    )
    clean_docs = docs.filter(~has_mention).withColumn("n_replaced", lit(0).cast("long"))
    return clean_docs.unionByName(rewritten_docs.drop(row_col, edits_col))


def find_mentions(texts: DataFrame) -> DataFrame:
    """Extract the PII mentions from the ``text`` of each ``row``, indexed by ``place``.

    Each result has the entity ``kind``, the preceding ``label`` for secrets, the ``mention`` text
    and its normalized ``identity``, which is null for false positives with invalid check digits.
    """
    with_names = texts.withColumn("full_names", _extract_full_names(col("text")))
    matches = regexp_extract_all("text", _mention_pattern(col("full_names")), 0)
    with_names = with_names.withColumn(
        "titled", extract_titled_given_names(col("full_names"))
    )
    exploded = with_names.select(
        "row", "titled", posexplode(matches).alias("place", "match")
    )

    match = col("match")
    label = regexp_extract(match, f"^{SECRET_LABEL_PATTERN}", 0)
    kind = coalesce(
        when(label != "", "secret"),
        *(
            when(match.rlike(rf"\A(?:{pattern})\z"), name)
            for name, pattern in PATTERNS.items()
        ),
        classify_name(match, col("titled")),
    )
    mention = substr(match, length(label) + 1)
    classified = exploded.select(
        "row",
        "place",
        kind.alias("kind"),
        label.alias("label"),
        mention.alias("mention"),
    )

    def normalize_and_validate(handler: EntityHandler) -> Column:
        identity = handler.identity(col("mention"))
        return when(handler.is_valid(identity), identity)

    return classified.withColumn("identity", _dispatch_by_kind(normalize_and_validate))


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``identity``) pair.

    Candidates are derived from the key, the entity and the attempt number. A candidate is rejected
    if it equals the original, is already assigned or, except for names, equals any real value in
    the corpus. Collisions are resolved by attempt number and then by value, and unassigned
    entities are retried. The result is therefore independent of partitioning, and an entity whose
    first candidate has no collision gets the same surrogate in every corpus.
    """
    entity_cols = ["kind", "identity"]
    pending = checkpoint_and_free_shuffles(
        entities.select(*entity_cols).dropna().distinct(), "entities"
    )
    originals = (
        pending.filter(~col("kind").isin(*NAME_KINDS))
        .select("identity")
        .toDF("surrogate")
    )
    key_digest = lit(hashlib.sha256(secret_key.encode()).hexdigest())
    inner_hash = sha2(concat_ws(":", key_digest, "kind", "attempt", "identity"), 256)
    rng = SeededRandom(col("seed"), col("attempt"))
    candidate = _dispatch_by_kind(lambda handler: handler.invent(col("identity"), rng))

    assignments, attempts = [], range(1)
    for _ in range(MAX_PASSES):
        candidates = (
            pending.withColumn("attempt", explode(lit(list(attempts))))
            .withColumn("seed", sha2(concat(key_digest, inner_hash), 256))
            .select("attempt", *entity_cols, candidate.alias("surrogate"))
        )
        reserved = union_all(
            [originals, *(df.select("surrogate") for df in assignments)]
        )
        accepted = (
            checkpoint_and_free_shuffles(candidates, "candidates")
            .filter(col("surrogate") != col("identity"))
            .groupBy("surrogate")
            .agg(F.min(struct("attempt", *entity_cols)).alias("claim"))
            .join(reserved, "surrogate", "left_anti")
            .groupBy("claim.kind", "claim.identity")
            .agg(min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assignments.append(checkpoint_and_free_shuffles(accepted, "surrogates"))
        pending = checkpoint_and_free_shuffles(
            pending.join(assignments[-1], entity_cols, "left_anti"), "entities"
        )
        if pending.isEmpty():
            return union_all(assignments)
        attempts = range(attempts.stop, attempts.stop + ATTEMPTS_PER_PASS)
    raise ValueError(
        f"no distinct surrogates are left for the kind {pending.first().kind}"
    )


def _reconcile_given_names(mentions: DataFrame) -> DataFrame:
    """Classify a word as a given name corpus-wide if a title identifies it as one anywhere.

    Otherwise "Mrs. Zelda Fox" and "Dr. Zelda Fox" would become two people. Mentions with a known
    gender keep it, and the rest get the word's most frequent gender, with ties going to female.
    """
    mentions = checkpoint_and_free_shuffles(mentions, "found-mentions")
    kind = col("kind")
    gender = when(count_if(kind == MALE) > count_if(kind == FEMALE), MALE).otherwise(
        FEMALE
    )
    given_names = (
        mentions.filter(kind.isin(FEMALE, MALE))
        .groupBy("identity")
        .agg(gender.alias("usual"))
    )
    resolved_kind = coalesce(when(kind.isin(FAMILY, FEMALE_FAMILY), col("usual")), kind)
    return (
        splittable_join(mentions, given_names, "identity")
        .withColumn("kind", resolved_kind)
        .drop("usual")
    )


def _dispatch_by_kind(build_expr: Callable[[EntityHandler], Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == kind, build_expr(handler))
            for kind, handler in ENTITY_HANDLERS.items()
        )
    )


def _has_mention(text: Column) -> Column:
    has_trigger = (
        text.rlike(f"[{TRIGGER_CHARS}]") | text.contains("AKIA") | text.contains("ASIA")
    )
    return has_trigger & text.rlike(STRUCTURED_PII_PATTERN) | text.rlike(
        full_name_pattern()
    )


def _extract_full_names(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(full_name_pattern()), 0))


def _mention_pattern(full_names: Column) -> Column:
    """Build a per-document regex matching structured PII and each word of ``full_names``."""
    words = array_join(extract_name_words(full_names), "|")
    name_pattern = concat(
        lit(f"|{WORD_START}(?:"), words, lit("|"), upper(words), lit(")")
    )
    return concat_ws(
        "",
        lit(STRUCTURED_PII_PATTERN),
        when(words != "", concat(name_pattern, lit(WORD_END))),
    )
