"""Suggest substitutes for unavailable components that have no engineering-approved alternate.

This is an exact top-k search that avoids scoring every active material. The score is monotonically non-decreasing in
each similarity, so among candidates that share no word or parent with a component, the best are its nearest neighbours
by cost. These set the initial score cutoff (the ``bar`` column). Candidates that share a parent or a word are compared
inside a join, which prunes pairs that cannot beat the cutoff. They are processed in random batches of increasing size,
and each batch raises the cutoff for the next, so few pairs per component survive a batch no matter how many materials
share its words.
"""

from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.functions.numbers import parse_number
from partledger.functions.text import word_set
from partledger.operators.bom.structure import get_distinct_links
from partledger.operators.frames import union_all
from partledger.operators.groups import OrderedGroups, ScanSpec, scan_all
from partledger.operators.joins import join_many_to_many
from partledger.operators.learning.logistic import fit_probability
from partledger.operators.materials.lifecycle import is_active, is_unavailable
from partledger.operators.materials.obsolescence import get_approved_alternates
from partledger.parallel import run_concurrently
from partledger.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

FEATURES = (
    "description_similarity",
    "context_similarity",
    "cost_similarity",
    "same_type",
    "same_unit",
)

_PAIR_KEY = ["material_id", "alternate_id"]
_RANKING_COLUMNS = ["score", "description_similarity"]
_ATTRIBUTES = ["material_type", "uom", "cost", "word_count", "parent_count"]

# Approximate cap on candidates per blocking key in the first batch. Each later batch multiplies the total processed.
_FIRST_BATCH_CANDIDATES = 64
_BATCH_GROWTH = 8
# Longer descriptions are indexed by each word paired with _LONG_DESCRIPTION_KEY instead of by every word pair.
_MAX_PAIRED_WORDS = 8
_LONG_DESCRIPTION_KEY = -1
# Pairs pruned inside the join are cheap, so a key is only worth splitting across tasks once it has this many.
_HOT_KEY_PAIR_THRESHOLD = 50_000_000


def suggest_substitutes(
    materials: DataFrame, edges: DataFrame, designs: DataFrame, top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` active materials for each unavailable component in ``edges`` without a usable alternate.

    A model is trained to distinguish approved alternates from random active materials. No omitted active material
    has a higher ``score``, and the ``FEATURES`` explain each score. Suggestions still require engineering approval.
    """
    return SubstituteModel(materials, edges, designs).best(top_k)


class SubstituteModel:
    """Profiles of all materials and a pairwise scoring model fitted to the approved alternates."""

    def __init__(
        self, materials: DataFrame, edges: DataFrame, designs: DataFrame
    ) -> None:
        self._links, approved = run_concurrently(
            materials.sparkSession,
            lambda: materialize(
                get_distinct_links(edges).withColumnRenamed(
                    "component_material", "material_id"
                )
            ),
            lambda: materialize(
                get_approved_alternates(materials, designs).filter(
                    "material_id != alternate_id"
                )
            ),
        )
        self._profiles = materialize(_profiles(materials, self._links, approved))
        eligible = self._profiles.filter("needs_substitute OR can_substitute")
        self._score, self._shelves, (self._worded, self._word_batches) = (
            run_concurrently(
                materials.sparkSession,
                lambda: self._fit(approved),
                lambda: _shelves(eligible),
                lambda: _index_by_word(eligible),
            )
        )
        self._uses, self._parent_batches = _index_by_parent(self._worded, self._links)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` and the ``score`` to pairs of ``material_id`` and ``alternate_id``."""
        return self._compare(pairs).withColumn("score", self._score)

    def best(self, top_k: int) -> DataFrame:
        """Return the ``top_k`` highest-scoring active materials for each component that needs a substitute."""
        checkpointer = IterationCheckpointer()

        def merge_top_pairs(*scored: DataFrame) -> DataFrame:
            pairs = (
                union_all(scored)
                .groupBy(*_PAIR_KEY)
                .agg(*[F.max(name).alias(name) for name in _RANKING_COLUMNS])
            )
            return checkpointer.store(_get_top_candidates(pairs, top_k))[0]

        top_pairs = merge_top_pairs(
            self.score(_find_cost_neighbours(self._shelves, top_k))
        )
        for in_batch in self._parent_batches:
            top_pairs = merge_top_pairs(
                top_pairs,
                self._sharing_parents(_get_score_cutoffs(top_pairs, top_k), in_batch),
            )
        for in_batch in self._word_batches:
            top_pairs = merge_top_pairs(
                top_pairs,
                self._sharing_words(_get_score_cutoffs(top_pairs, top_k), in_batch),
            )
        return (
            _get_top_candidates(self.score(top_pairs.select(*_PAIR_KEY)), top_k)
            .withColumnsRenamed(
                {
                    "material_id": "component_material",
                    "alternate_id": "substitute_material",
                }
            )
            .select(
                "component_material",
                "position",
                "substitute_material",
                "score",
                *FEATURES,
            )
        )

    def _fit(self, approved: DataFrame) -> Column:
        labelled = [
            approved.withColumn("is_approved", F.lit(True)),
            _sample_negative_pairs(approved, self._profiles).withColumn(
                "is_approved", F.lit(False)
            ),
        ]
        features = [F.col(name) for name in FEATURES]
        return fit_probability(
            self._compare(union_all(labelled)), "is_approved", features, monotone=True
        )

    def _sharing_parents(self, cutoffs: DataFrame, in_batch: Column) -> DataFrame:
        """Score the candidates in a batch that share a parent with a component and could beat its cutoff.

        Uses prefix filtering: two materials share at most their rarest shared token and their more frequent ones.
        """
        components = self._uses.filter("needs_substitute").join(cutoffs, "material_id")
        components = _with_feature_upper_bounds(
            components, F.col("most_words"), F.col("most_parents")
        ).filter(self._reaches_bar())
        candidates = self._uses.filter(F.col("can_substitute") & in_batch)
        candidate_pairs = self._challengers(
            components, candidates, F.least("most_parents", "other_most_parents")
        )
        return self.score(candidate_pairs.select(*_PAIR_KEY).distinct())

    def _sharing_words(self, cutoffs: DataFrame, in_batch: Column) -> DataFrame:
        """Score the candidates in a batch that beat a component's cutoff on shared words, assuming no shared parents.

        If one shared word cannot reach the cutoff, the join key is the two rarest shared words, which is far more
        selective.
        """
        exploded_words = F.posexplode("words").alias("commoner", "word")
        is_short = F.col("most_words") <= _MAX_PAIRED_WORDS
        join_key = F.xxhash64("word", "partner")
        long_description_key = F.lit(_LONG_DESCRIPTION_KEY).cast("long")

        def build_single_word_entry(partner: Column) -> Column:
            return F.array(
                F.struct(
                    partner.alias("partner"), (F.col("commoner") + 1).alias("most")
                )
            )

        word_pair_entries = F.transform(
            F.slice("words", 1, F.col("commoner")),
            lambda partner, index: F.struct(
                partner.alias("partner"), (index + 2).alias("most")
            ),
        )
        entries = F.concat(
            F.when(F.col("needs_two"), word_pair_entries).otherwise(
                build_single_word_entry(F.col("word"))
            ),
            build_single_word_entry(long_description_key),
        )
        components = (
            _with_feature_upper_bounds(
                self._worded.filter("needs_substitute").join(cutoffs, "material_id"),
                F.lit(1),
                F.lit(0),
            )
            .withColumn("needs_two", is_short & ~self._reaches_bar())
            .select("*", exploded_words)
            .select("*", F.inline(entries))
            .withColumns({"key": join_key, "most_words": F.col("most")})
        )
        components = _with_feature_upper_bounds(
            components, F.col("most_words"), F.lit(0)
        ).filter(self._reaches_bar())
        partners = F.when(
            is_short, F.slice("words", 1, F.col("commoner") + 1)
        ).otherwise(F.array(long_description_key))
        candidates = (
            self._worded.filter(F.col("can_substitute") & in_batch)
            .select("*", exploded_words)
            .withColumn("partner", F.explode(partners))
            .select(*self._worded.columns, join_key.alias("key"))
        )
        return self._challengers(components, candidates, F.lit(0))

    def _challengers(
        self, components: DataFrame, candidates: DataFrame, shared_parents: Column
    ) -> DataFrame:
        """Join on ``key`` and return the pairs that would rank above the cutoff given the ``shared_parents`` count.

        Word bitmasks prune most pairs before the word arrays are compared.
        """
        bound_columns = [
            name
            for name in ("word_bits", "most_words", "most_parents")
            if name in candidates.columns
        ]
        columns = ["key", "material_id", "words", *_ATTRIBUTES, *bound_columns]
        candidates = _rename_as_alternates(
            candidates.select(*columns)
        ).withColumnRenamed("other_key", "key")
        # Force a sort-merge join: Spark estimates both sides from their file sizes, before rows are exploded per key.
        components = components.select(
            *columns, "bar", "bar_similarity", "bar_id"
        ).hint("merge")
        hash_collisions = F.array_size("words") - F.bit_count("word_bits")
        shared_bits = F.bit_count(
            F.col("word_bits").bitwiseAND(F.col("other_word_bits"))
        )
        beats_cutoff = _to_struct(
            self._score, F.col("description_similarity"), F.col("bar_id")
        ) > _to_struct(F.col("bar"), F.col("bar_similarity"), F.col("alternate_id"))
        return (
            join_many_to_many(candidates, components, "key", _HOT_KEY_PAIR_THRESHOLD)
            .withColumns(
                _build_features(
                    F.least(shared_bits + hash_collisions, "most_words"), shared_parents
                )
            )
            .withColumn("is_hopeful", self._score >= F.col("bar"))
            .withColumns(_build_features(_shared_word_count(), shared_parents))
            .filter(F.col("is_hopeful") & beats_cutoff)
            .select(*_PAIR_KEY, self._score.alias("score"), "description_similarity")
        )

    def _reaches_bar(self) -> Column:
        return _to_struct(self._score, F.col("description_similarity")) >= _to_struct(
            F.col("bar"), F.col("bar_similarity")
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        profiles = self._profiles.select("material_id", "words", *_ATTRIBUTES)
        pair_features = materialize(
            pairs.join(profiles, "material_id")
            .join(_rename_as_alternates(profiles), "alternate_id")
            .withColumns(_build_features(_shared_word_count(), F.lit(0)))
            .select(*pairs.columns, "parent_count", "other_parent_count", *FEATURES)
        )
        return (
            pair_features.join(
                _count_shared_parents(pair_features, self._links), _PAIR_KEY, "left"
            )
            .withColumn(
                "context_similarity",
                _jaccard_similarity(F.col("shared_parents"), "parent_count"),
            )
            .select(*pairs.columns, *FEATURES)
        )


def _profiles(materials: DataFrame, links: DataFrame, approved: DataFrame) -> DataFrame:
    """Build each material's comparison attributes and its ``needs_substitute`` and ``can_substitute`` flags."""
    parent_counts = links.groupBy("material_id").agg(F.count("*").alias("parent_count"))
    alternate_counts = approved.groupBy("material_id").agg(
        F.count("*").alias("alternates")
    )
    cost = parse_number("standard_cost_usd").cast("double")
    return (
        materials.join(parent_counts, "material_id", "left")
        .join(alternate_counts, "material_id", "left")
        .select(
            "material_id",
            "material_type",
            "uom",
            "parent_count",
            word_set("description").alias("words"),
            F.when(cost > 0, cost).alias("cost"),
            (
                is_unavailable() & F.isnotnull("parent_count") & F.isnull("alternates")
            ).alias("needs_substitute"),
            is_active().alias("can_substitute"),
        )
        .withColumn("word_count", F.array_size("words"))
    )


def _shelves(profiles: DataFrame) -> DataFrame:
    """Group components and candidates into blocks (``shelf``) sorted by cost. ``place`` is the running candidate count.

    Each material belongs to up to four blocks, one per combination of requiring ``same_type`` and ``same_unit``.
    """
    blocking_rules = [
        F.struct(
            F.lit(same_type).alias("same_type"), F.lit(same_unit).alias("same_unit")
        )
        for same_type, same_unit in product([True, False], repeat=2)
    ]
    blocks = (
        profiles.select("*", F.inline(F.array(*blocking_rules)))
        .filter(
            "(material_type IS NOT NULL OR NOT same_type) AND (uom IS NOT NULL OR NOT same_unit)"
        )
        .withColumn(
            "shelf",
            F.expr(
                "array(if(same_type, material_type, NULL), if(same_unit, uom, NULL))"
            ),
        )
        .select("shelf", "material_id", "cost", "can_substitute")
    )
    by_cost = OrderedGroups.measure(blocks, ["shelf"], ["cost", "material_id"])
    return materialize(
        by_cost.scan(
            blocks, ScanSpec(totals={"place": F.col("can_substitute").cast("int")})
        )
    )


def _index_by_word(profiles: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Materialize the profiles with ``words`` as blocking keys, most frequent first, and also return batch filters.

    ``most_words`` is the number of those keys, and each key sets one bit in the 64-bit ``word_bits`` mask.
    """
    word_keys, batch_filters = _build_blocking_keys(
        profiles.select(
            "material_id", "can_substitute", F.explode("words").alias("trait")
        )
    )
    words = word_keys.groupBy("material_id").agg(
        F.sort_array(F.collect_set(F.struct("offers", "key")), asc=False)["key"].alias(
            "words"
        ),
        F.expr("bit_or(shiftleft(1L, pmod(hash(key), 64)))").alias("word_bits"),
    )
    indexed = (
        profiles.drop("words")
        .join(words, "material_id", "left")
        .withColumns(
            {
                "words": F.coalesce("words", F.array()),
                "word_bits": F.zeroifnull("word_bits"),
            }
        )
    )
    return (
        materialize(indexed.withColumn("most_words", F.array_size("words"))),
        batch_filters,
    )


def _index_by_parent(
    profiles: DataFrame, links: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Materialize one row per profile and parent blocking ``key``, and also return batch filters.

    ``most_parents`` counts that parent and the material's more frequent parents.
    """
    flags = profiles.select("material_id", "can_substitute")
    parent_keys, batch_filters = _build_blocking_keys(
        links.withColumnRenamed("parent_material", "trait").join(flags, "material_id")
    )
    parent_keys = materialize(parent_keys.distinct())
    by_frequency = OrderedGroups.measure(
        parent_keys, ["material_id"], [F.desc("offers"), "key"]
    )
    ranked = by_frequency.scan(parent_keys, ScanSpec(totals={"most_parents": F.lit(1)}))
    return (
        materialize(ranked.drop("offers").join(profiles, "material_id")),
        batch_filters,
    )


def _build_blocking_keys(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Assign a numeric blocking ``key`` to each token (``trait``) found in both a component and a candidate.

    ``offers`` is the number of candidates with the token. Also returns filters that split the materials into batches
    for a search on these keys.
    """
    tokens = df.groupBy("trait").agg(
        F.count_if("can_substitute").alias("offers"), F.count("*").alias("holders")
    )
    tokens = tokens.filter("0 < offers AND offers < holders").withColumn(
        "key", F.monotonically_increasing_id()
    )
    tokens, (max_candidates,) = materialize_with_metrics(
        tokens.drop("holders"), F.max("offers")
    )
    return df.join(tokens, "trait").select(
        "material_id", "key", "offers"
    ), _build_batch_filters(max_candidates or 0)


def _build_batch_filters(max_candidates: int) -> list[Column]:
    """Build filters on the hash of ``material_id`` that assign every material to exactly one batch."""
    boundaries = [0, 1]
    while max_candidates > boundaries[-1] * _FIRST_BATCH_CANDIDATES:
        boundaries.append(boundaries[-1] * _BATCH_GROWTH)
    bucket = F.pmod(F.xxhash64("material_id"), F.lit(boundaries[-1]))
    return [bucket.between(start, end - 1) for start, end in pairwise(boundaries)]


def _get_top_candidates(scored: DataFrame, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy("material_id").orderBy(
        *map(F.desc, _RANKING_COLUMNS), "alternate_id"
    )
    return scored.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= top_k
    )


def _get_score_cutoffs(top_pairs: DataFrame, top_k: int) -> DataFrame:
    """Return each component's k-th best candidate as its cutoff.

    A component with fewer than ``top_k`` has already been compared with every candidate and needs no cutoff.
    """
    kth_pairs = top_pairs.filter(F.col("position") == top_k)
    return kth_pairs.select(*_PAIR_KEY, *_RANKING_COLUMNS).toDF(
        "material_id", "bar_id", "bar", "bar_similarity"
    )


def _get_eligible_alternates(blocks: DataFrame) -> DataFrame:
    return blocks.filter("can_substitute").withColumnRenamed(
        "material_id", "alternate_id"
    )


def _find_cost_neighbours(blocks: DataFrame, top_k: int) -> DataFrame:
    """Pair each component with the ``top_k`` nearest candidates above and below its cost in each of its blocks."""
    positions = F.explode(
        F.sequence(F.col("place") - top_k + 1, F.col("place") + top_k)
    )
    components = blocks.filter(~F.col("can_substitute")).select(
        "shelf", "material_id", positions.alias("place")
    )
    return (
        components.join(_get_eligible_alternates(blocks), ["shelf", "place"])
        .select("material_id", "alternate_id")
        .distinct()
    )


def _sample_negative_pairs(approved: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sample a negative for each approved pair by pairing its material with the next active material in hash order."""
    anchors = approved.select(
        "material_id", F.xxhash64("material_id", "alternate_id").alias("lot")
    )
    candidates = profiles.filter("can_substitute").selectExpr(
        "material_id AS offer", "xxhash64(material_id) AS lot"
    )
    next_candidate = ScanSpec(following={"alternate_id": F.col("offer")})
    sampled = scan_all(
        union_all([anchors, candidates]),
        ["lot", "offer", "material_id"],
        next_candidate,
    )
    return sampled.filter("material_id != alternate_id").select(
        "material_id", "alternate_id"
    )


def _count_shared_parents(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count ``shared_parents`` per pair.

    Only the side with fewer parents is expanded, which limits join fan-out for parts used in many BOMs.
    """
    ids = F.when(
        F.col("parent_count") <= F.col("other_parent_count"), F.array(*_PAIR_KEY)
    ).otherwise(F.array(*_PAIR_KEY[::-1]))
    return (
        pairs.filter("parent_count > 0 AND other_parent_count > 0")
        .select(
            "material_id",
            "alternate_id",
            ids[0].alias("rarer"),
            ids[1].alias("commoner"),
        )
        .distinct()
        .join(links.withColumnRenamed("material_id", "rarer"), "rarer")
        .join(
            links.withColumnRenamed("material_id", "commoner"),
            ["commoner", "parent_material"],
        )
        .groupBy("material_id", "alternate_id")
        .agg(F.count("*").alias("shared_parents"))
    )


def _rename_as_alternates(profiles: DataFrame) -> DataFrame:
    return profiles.toDF(
        *[
            "alternate_id" if name == "material_id" else f"other_{name}"
            for name in profiles.columns
        ]
    )


def _build_features(shared_words: Column, shared_parents: Column) -> dict[str, Column]:
    return {
        "description_similarity": _jaccard_similarity(shared_words, "word_count"),
        "context_similarity": _jaccard_similarity(shared_parents, "parent_count"),
        "cost_similarity": _cost_similarity(F.col("cost"), F.col("other_cost")),
        "same_type": F.expr("(material_type = other_material_type) IS TRUE"),
        "same_unit": F.expr("(uom = other_uom) IS TRUE"),
    }


def _with_feature_upper_bounds(
    components: DataFrame, shared_words: Column, shared_parents: Column
) -> DataFrame:
    """Add upper bounds on the ``FEATURES`` for a candidate with the given numbers of shared words and parents."""
    return components.withColumns(
        {
            "description_similarity": _safe_divide(shared_words, F.col("word_count")),
            "context_similarity": _safe_divide(shared_parents, F.col("parent_count")),
            "cost_similarity": _cost_similarity(F.col("cost"), F.col("cost")),
            "same_type": F.isnotnull("material_type"),
            "same_unit": F.isnotnull("uom"),
        }
    )


def _to_struct(*values: Column) -> Column:
    return F.struct(*[value.alias(f"_{index}") for index, value in enumerate(values)])


def _shared_word_count() -> Column:
    return F.array_size(F.array_intersect("words", "other_words"))


def _jaccard_similarity(intersection_size: Column, size_col: str) -> Column:
    return _safe_divide(
        intersection_size,
        F.col(size_col) + F.col(f"other_{size_col}") - intersection_size,
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))


def _cost_similarity(cost: Column, other_cost: Column) -> Column:
    return F.zeroifnull(F.least(cost / other_cost, other_cost / cost))
