"""Remove duplicate and near-duplicate lines with an exact set-similarity join in plain Spark SQL.

Each line is represented as the set of its lower-cased words. With words sorted by ascending frequency, two similar
sets must share one of their first few words, so only those prefixes are joined (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). Length, positional and bitmap filters prune pairs inside the join, and the
Jaccard similarity of the remaining candidates is verified. None of the filters produces false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tripmart.llm.workspace import Workspace, keep
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.relational import union_all
from tripmart.session import overridden

# A run of letters, marks and digits. Java matches one category faster than a union, so letters are tried first.
# ASCII-only lines use a simpler pattern that yields the same words.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]\p{L}*[\p{L}\p{M}\p{N}]*"
ASCII_WORD_PATTERN = r"\p{Alnum}+"
DOCUMENT_KEYS = ("doc_order", "doc_hash")
LINE_KEYS = (*DOCUMENT_KEYS, "line_no")
BITMAP_COLUMNS = ("low_bits", "high_bits")

# Maximum number of slots in the hashed word frequency table, which is sent to every task.
MAX_FREQUENCY_SLOTS = 1 << 20
# Approximate number of words per counting task, so that partial aggregation shuffles far fewer rows than it reads.
WORDS_PER_COUNT = 16 * MAX_FREQUENCY_SLOTS
# Size the hash aggregate's fast first-level map to hold all slots.
WORD_COUNT_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}
# An anchor shared by at least this many lines is a hot key, and its lines are treated as a cluster of variants.
HOT_KEY_THRESHOLD = 4
# Cluster representatives whose sizes differ by less than this factor are interchangeable.
SIZE_CLASS_RATIO = 1.06
# Split the main join by key into this many passes to reduce peak shuffle space.
JOIN_PASSES = 2
# Parquet's legacy format writes non-null array elements as plain repeated values instead of one group per element.
LEGACY_PARQUET_CONF = {"spark.sql.parquet.writeLegacyFormat": "true"}


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines`` and 0-based ``removed_lines``.

    A line is removed if its Jaccard similarity with any earlier line in the corpus, kept or not, is at least
    ``threshold``. Lines are ordered by ``doc_id`` (nulls last), then by text hash for duplicate ids, then by line
    number. Rows with the same id and text are treated as one document and get the same result. Lines without words
    are always kept, so null and empty texts are returned unchanged. Texts and lines may have any length. Empty input
    produces empty output.
    """
    annotated = _with_removed_lines(docs.select("doc_id", "text"), threshold)
    n_newlines = F.octet_length("row.text") - F.octet_length(
        F.replace("row.text", F.lit("\n"))
    )
    n_lines = F.coalesce(n_newlines + 1, F.lit(0))
    return annotated.select(
        "row.doc_id",
        _remaining_text().alias("text"),
        n_lines.alias("n_lines"),
        "removed_lines",
    )


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines`, keeping all columns and dropping rows that lose every word."""
    annotated = _with_removed_lines(docs, threshold)
    deduped = annotated.select(
        F.col("row").withField("text", _remaining_text()).alias("row"), "emptied"
    )
    return deduped.filter(~F.col("emptied")).select("row.*")


def _with_removed_lines(docs: DataFrame, threshold: float) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("doc_order"),
        F.xxhash64("text").alias("doc_hash"),
    )
    with Workspace(docs.sparkSession) as workspace, overridden(
        docs.sparkSession, LEGACY_PARQUET_CONF
    ):
        lines, n_words = workspace.store_with_total(
            _build_word_sets(keyed_docs), F.sum("size")
        )
        lines = lines.filter("size > 0")
        shared_anchor_sets, exact_duplicates = _group_identical_sets(lines, workspace)
        distinct_lines = lines.join(
            broadcast_if_small(exact_duplicates), "line", "left_anti"
        )
        with overridden(docs.sparkSession, WORD_COUNT_CONF):
            sets = workspace.store(
                _with_filter_features(distinct_lines, lines, n_words, exact_threshold)
            )
        near_duplicates = _SimilarityJoin(
            workspace, lines, exact_threshold
        ).later_matches(sets, shared_anchor_sets)
        removals = keep(
            _aggregate_removed_lines(
                lines, sets.join(near_duplicates, "line", "left_anti")
            )
        )
    return keyed_docs.join(
        broadcast_if_small(removals), list(DOCUMENT_KEYS), "left"
    ).select(
        "row",
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
        F.coalesce("emptied", F.lit(False)).alias("emptied"),
    )


def _aggregate_removed_lines(lines: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Return the removed line numbers of each affected document, with ``emptied`` set if no line with words remains.

    Lines are packed into bitmasks, 64 per ``run``, so that a document's lines are combined before the shuffle.
    """
    run = F.expr("line_no & -64").alias("run")
    line_bit = F.expr("shiftleft(1L, line_no & 63)")
    zero = F.expr("0L")
    flags = union_all(
        lines.select(
            *DOCUMENT_KEYS, run, line_bit.alias("present"), zero.alias("kept")
        ),
        kept_lines.select(
            *DOCUMENT_KEYS, run, zero.alias("present"), line_bit.alias("kept")
        ),
    )
    removed_mask = F.bit_or("present").bitwiseXOR(F.bit_or("kept")).alias("gone")
    masks = flags.groupBy(*DOCUMENT_KEYS, "run").agg(
        removed_mask, (F.bit_or("kept") == 0).alias("emptied")
    )
    masks = masks.withColumn(
        "emptied", F.every("emptied").over(Window.partitionBy(*DOCUMENT_KEYS))
    ).filter("gone != 0")
    removed = masks.withColumn("at", F.explode(F.expr("sequence(0, 63)"))).filter(
        "getbit(gone, at) = 1"
    )
    line_numbers = F.sort_array(F.collect_list(F.col("run") + F.col("at")))
    return removed.groupBy(*DOCUMENT_KEYS, "emptied").agg(
        line_numbers.alias("removed_lines")
    )


def _remaining_text() -> Column:
    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    # The single-element array binds the split to a lambda variable, so it is not re-evaluated for every line.
    deduped_text = F.transform(F.array(F.split("row.text", "\n")), join_kept_lines)[0]
    return F.when(F.size("removed_lines") > 0, deduped_text).otherwise(
        F.col("row.text")
    )


def _build_word_sets(keyed_docs: DataFrame) -> DataFrame:
    """Return each line's keys, a unique ``line`` id, its distinct ``words`` as sorted hashes, and ``n_negative``.

    Identical sets have the same ``digest``. Sets with the same ``size`` and four smallest hashes share an ``anchor``.
    """
    lines = keyed_docs.select(
        *DOCUMENT_KEYS,
        F.posexplode(F.split("row.text", "\n")).alias("line_no", "content"),
    )
    ascii_words, unicode_words = (
        F.regexp_extract_all(F.lower("content"), F.lit(pattern), 0)
        for pattern in (ASCII_WORD_PATTERN, WORD_PATTERN)
    )
    words = F.when(
        F.octet_length("content") == F.length("content"), ascii_words
    ).otherwise(unicode_words)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    # The sorted position of a zero sentinel gives the number of negative hashes, much faster than a lambda would.
    zero = F.lit(0).cast("bigint")
    sorted_hashes = lines.select(
        *LINE_KEYS,
        F.sort_array(F.array_union(hashes, F.array(zero))).alias("with_zero"),
    )
    sets = sorted_hashes.select(
        *LINE_KEYS,
        F.monotonically_increasing_id().alias("line"),
        F.array_remove("with_zero", zero).alias("words"),
        (F.array_position("with_zero", zero) - 1).cast("int").alias("n_negative"),
        (F.size("with_zero") - 1).alias("size"),
    )
    return sets.withColumns(
        {
            "digest": F.xxhash64("words"),
            "anchor": F.xxhash64("size", F.slice("words", 1, 4)),
        }
    )


def _group_identical_sets(
    lines: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Among lines sharing an anchor, return each set's first line with its ``copies`` count, and the other ``line`` ids.

    Most lines have a unique anchor, so they have no exact duplicate and need not be sorted.
    """
    shared_anchors = workspace.store(
        lines.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = lines.select(*LINE_KEYS, "line", "anchor", "digest").join(
        broadcast_if_small(shared_anchors), "anchor", "left_semi"
    )
    candidates = workspace.store(candidates)
    first_line = F.min(F.struct(*LINE_KEYS, "line")).alias("first")
    sets = candidates.groupBy("digest", "anchor").agg(
        first_line, F.count("*").alias("copies")
    )
    sets = workspace.store(
        sets.select("first.doc_order", "first.line", "anchor", "copies")
    )
    return sets, workspace.store(
        candidates.select("line").join(
            broadcast_if_small(sets.select("line")), "line", "left_anti"
        )
    )


def _build_frequency_table(lines: DataFrame, n_words: int, n_slots: int) -> Column:
    """Build an array of the log-scaled line frequency of each hash slot's words, shifted left by 24 bits.

    Hash collisions overestimate a word's frequency, which can add candidates but never loses a match.
    """
    n_tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism, n_words // WORDS_PER_COUNT
    )
    slot_ids = (
        lines.coalesce(n_tasks)
        .select(F.explode("words"))
        .select(F.col("col").bitwiseAND(n_slots - 1).alias("id"))
    )
    counts = (
        union_all(slot_ids, lines.sparkSession.range(n_slots)).groupBy("id").count()
    )
    log_frequency = F.least(F.floor(3 * F.log2("count")), F.lit(127))
    entries = F.sort_array(
        F.collect_list(F.shiftleft("id", 32) + F.shiftleft(log_frequency, 24))
    )
    return counts.agg(
        F.transform(entries, lambda entry: entry.bitwiseAND(2**32 - 1))
    ).scalar()


def _with_filter_features(
    sets: DataFrame, lines: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``sets`` with the size, prefix and bitmaps the filters need, using word frequencies from all ``lines``."""
    n_slots = min(MAX_FREQUENCY_SLOTS, 1 << (n_words // 16).bit_length())

    def encode_words(frequency_table: Column) -> Column:
        """Encode each word as a sort and join key: its frequency and 24 hash bits. Collisions only add candidates."""

        def encode_word(word: Column) -> Column:
            key = frequency_table[word.bitwiseAND(n_slots - 1)].bitwiseOR(
                F.shiftrightunsigned(word, 40)
            )
            # Spark only sorts an array without boxing if it knows that the elements are non-nullable.
            return F.coalesce(key, F.expr("0L"))

        return F.transform("words", encode_word)

    def build_bitmap(keys: Column) -> Column:
        def flip_bit(acc: Column, key: Column) -> Column:
            # shiftleft uses only the lowest six bits of the shift amount.
            return acc.bitwiseXOR(F.call_function("shiftleft", F.expr("1L"), key))

        return F.aggregate(keys, F.expr("0L"), flip_bit)

    size = F.col("size")
    # The single-element array binds the table to a lambda variable, which is faster to read per word than the subquery.
    word_keys = F.transform(F.array("rarity"), encode_words)[0].cast(
        ArrayType(IntegerType(), containsNull=False)
    )
    keyed_sets = sets.withColumn(
        "rarity", _build_frequency_table(lines, n_words, n_slots)
    ).select(*sets.columns, word_keys.alias("keys"))
    return keyed_sets.select(
        *LINE_KEYS,
        "line",
        "size",
        F.slice(F.sort_array("keys"), 1, _prefix_length(size, threshold)).alias(
            "prefix"
        ),
        build_bitmap(F.slice("keys", 1, F.col("n_negative"))).alias("low_bits"),
        build_bitmap(F.slice("keys", F.col("n_negative") + 1, size)).alias("high_bits"),
    )


def _bit_length(size: Column) -> Column:
    """Return the number of binary digits in ``size``."""
    return F.octet_length(F.bin(size))


def _add_size_bucket_to_key(postings: DataFrame) -> DataFrame:
    """Pack the size bucket (``octave``) into the ``word`` join key, since one key sorts faster than two."""
    return postings.withColumn(
        "word", F.expr("shiftleft(bigint(octave), 32) | word")
    ).drop("octave")


def _prefix_length(size: Column, min_overlap: Fraction) -> Column:
    """Return the prefix length that must contain a shared word if a set shares at least the fraction ``min_overlap``."""
    max_unshared = 1 - min_overlap
    return (
        F.floor(size.cast("bigint") * max_unshared.numerator / max_unshared.denominator)
        + 1
    ).cast("int")


class _SimilarityJoin:
    """Prefix-filtered self-join that finds word sets similar to an earlier one."""

    def __init__(self, workspace: Workspace, lines: DataFrame, threshold: Fraction):
        self.work = workspace
        self.lines = lines
        self.threshold = threshold

    def later_matches(
        self, sets: DataFrame, shared_anchor_sets: DataFrame
    ) -> DataFrame:
        """Return the ``line`` id of every set with an earlier match. Clusters are detected in ``shared_anchor_sets``.

        One match is enough, so a cluster of variants need not be self-joined. All sets are first joined to the cluster
        representatives, using the short prefix because a cluster's sets have the same size. Sets matched in this step
        still count as earlier lines for the unmatched sets, but are not compared with each other.
        """
        store = self.work.store
        representative_pairs = self._candidates(
            self._index(sets),
            broadcast_if_small(store(self._leader_probes(sets, shared_anchor_sets))),
        )
        matched = broadcast_if_small(store(self._verified(store(representative_pairs))))

        unmatched = sets.join(matched, "line", "left_anti")
        size_condition = F.col("b.size") <= F.col("a.size")
        matched_probes = broadcast_if_small(
            store(self._sized_probes(sets.join(matched, "line", "left_semi")))
        )
        pairs = [
            store(
                self._candidates(
                    matched_probes, self._sized_index(unmatched), size_condition
                )
            )
        ]
        for pass_index in range(JOIN_PASSES):
            in_pass = F.pmod("word", F.lit(JOIN_PASSES)) == pass_index
            probes = self._sized_probes(unmatched).filter(in_pass)
            index = self._sized_index(sets).filter(in_pass)
            pairs.append(store(self._candidates(probes, index, size_condition)))
        return broadcast_if_small(
            store(union_all(matched, self._verified(union_all(*pairs))))
        )

    def _leader_probes(
        self, sets: DataFrame, shared_anchor_sets: DataFrame
    ) -> DataFrame:
        """Return probes for each cluster's earliest and most duplicated lines, at most two per word and size class.

        This bounds the join fan-out per probe, regardless of a cluster's size or how many anchors it spans.
        """

        def select_representatives(column: str) -> Column:
            earliest = F.min_by(column, "doc_order")
            most_duplicated = F.max_by(column, "copies")
            return F.array_distinct(F.array(earliest, most_duplicated)).alias("leaders")

        clusters = shared_anchor_sets.groupBy("anchor").agg(
            F.sum("copies").alias("lines"), select_representatives("line")
        )
        line_ids = self.work.store(
            clusters.filter(F.col("lines") >= HOT_KEY_THRESHOLD).select(
                F.explode("leaders").alias("line")
            )
        )
        representatives = self.work.store(
            shared_anchor_sets.join(
                broadcast_if_small(line_ids), "line", "left_semi"
            ).select("line", "copies")
        )
        probes = self._probes(
            sets.join(broadcast_if_small(representatives), "line"),
            "doc_order",
            "copies",
        )
        probes = probes.withColumn(
            "probe", F.struct(*probes.drop("doc_order", "copies").columns)
        )
        size_class = F.floor(F.log(SIZE_CLASS_RATIO, F.col("size")))
        return (
            probes.groupBy("word", size_class)
            .agg(select_representatives("probe"))
            .select(F.inline("leaders"))
        )

    def _probes(
        self, sets: DataFrame, *extra_columns: str, prefix: Column | str = "prefix"
    ) -> DataFrame:
        """Explode to one row per prefix word, with the number of words ``remaining`` from it to the end of its set."""
        words = F.posexplode(prefix).alias("at", "word")
        postings = sets.select("line", "size", *BITMAP_COLUMNS, *extra_columns, words)
        return postings.withColumn("remaining", F.col("size") - F.col("at")).drop("at")

    def _index(self, sets: DataFrame) -> DataFrame:
        """Like :meth:`_probes`, but use the shorter prefix that suffices when the other set is at least as large."""
        length = _prefix_length(
            F.col("size"), 2 * self.threshold / (1 + self.threshold)
        )
        return self._probes(sets, prefix=F.slice("prefix", 1, length))

    def _sized_probes(self, sets: DataFrame) -> DataFrame:
        """Like :meth:`_probes`, but keyed to join only :meth:`_sized_index` rows in the set's power-of-two size bucket."""
        return _add_size_bucket_to_key(
            self._probes(
                sets.withColumn("octave", _bit_length(F.col("size"))), "octave"
            )
        )

    def _sized_index(self, sets: DataFrame) -> DataFrame:
        """Index each set in every size bucket that can hold a match at least as large.

        Each bucket uses the prefix length required for its smallest such match.
        """
        num, denom = self.threshold.as_integer_ratio()
        size_buckets = F.sequence(
            _bit_length(F.col("size")),
            _bit_length(F.expr(f"size * {denom}L div {max(num, 1)}")),
        )
        total_size_sql = "(size + greatest(size, shiftleft(1L, octave - 1)))"
        length = F.expr(f"int(size - ({total_size_sql} * {num} - 1) div {num + denom})")
        exploded = sets.withColumn("octave", F.explode(size_buckets))
        return _add_size_bucket_to_key(
            self._probes(exploded, "octave", prefix=F.slice("prefix", 1, length))
        )

    def _candidates(
        self, left: DataFrame, right: DataFrame, *conditions: Column
    ) -> DataFrame:
        """Return distinct pairs of lines that share a prefix word and pass the filters.

        Both sides come directly from a scan, which lets adaptive query execution split partitions skewed by a frequent word.
        """
        num, denom = self.threshold.as_integer_ratio()
        sizes = F.col("a.size").cast("bigint"), F.col("b.size").cast("bigint")
        total_size = sizes[0] + sizes[1]
        # Each word flips one of 128 bits, so the Hamming distance is a lower bound on the number of differing words.
        low_distance, high_distance = (
            F.bit_count(F.col(f"a.{column}").bitwiseXOR(F.col(f"b.{column}")))
            for column in BITMAP_COLUMNS
        )
        length_filter = F.least(*sizes) * denom >= F.greatest(*sizes) * num
        positional_filter = self._suffices(
            F.least("a.remaining", "b.remaining"), total_size
        )
        bitmap_filter = (low_distance + high_distance) * (denom + num) <= total_size * (
            denom - num
        )

        # Apply the bitmap filter first, as it prunes nearly every pair.
        pairs = left.alias("a").join(right.alias("b"), "word")
        for condition in (
            bitmap_filter,
            *conditions,
            length_filter,
            positional_filter,
            F.expr("a.line != b.line"),
        ):
            pairs = pairs.filter(condition)
        return (
            pairs.select(F.least("a.line", "b.line"), F.greatest("a.line", "b.line"))
            .toDF("one", "other")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the later ``line`` of each materialized candidate pair whose Jaccard similarity meets the threshold."""
        line_ids = union_all(
            *(pairs.select(F.col(side).alias("line")) for side in pairs.columns)
        )
        sets = self.lines.join(
            broadcast_if_small(self.work.store(line_ids.distinct())),
            "line",
            "left_semi",
        )
        sets = self.work.store(
            sets.select("line", F.struct(*LINE_KEYS, "line").alias("place"), "words")
        )
        pairs = pairs.distinct()
        for side in ("one", "other"):
            pairs = pairs.join(sets.toDF(side, f"{side}_place", f"{side}_words"), side)
        overlap = F.size(F.array_intersect("one_words", "other_words"))
        matches = pairs.filter(
            self._suffices(overlap, F.size("one_words") + F.size("other_words"))
        )
        return matches.select(
            F.greatest("one_place", "other_place")["line"].alias("line")
        ).distinct()

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold, using integer arithmetic so that exact ties match."""
        num, denom = self.threshold.as_integer_ratio()
        return overlap.cast("bigint") * (denom + num) >= total_size.cast("bigint") * num
