"""License detection using MinHash LSH over sliding text windows, implemented with built-in Spark functions only.

Texts are split into overlapping windows of shingles. Templates are split into segments short enough that any quoted
segment fits entirely within a window. A template becomes a candidate when one of its segments collides with a window
in any MinHash band. The surrounding passage is then verified exactly against a shingle containment threshold.

The template bands are broadcast, so the scan runs as a single codegen stage and only candidate passages and
document keys are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    raise_error,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from lanewise.functions.columns import with_pushdown_barrier, build_struct
from lanewise.llm.documents import select_keyed_texts
from lanewise.llm.license_templates import TEMPLATES
from lanewise.sources.workspace import create_small_dataframe

# Limits the size of the broadcast table, which has one row per segment and band.
MAX_TEMPLATE_CHARS = 1 << 18


@dataclass(frozen=True)
class ScanConfig:
    """Window size and stride, in shingles, and the minimum ``percent`` of a template that a match must contain.

    The number of bands is derived from the worst case: a window and a segment that share a single shingle may fail
    to collide with probability at most ``miss_chance``. Their similarity is low, so one row per band is cheapest.
    The defaults give 88 bands, which miss a fully quoted segment with probability below 1e-17.
    """

    shingle_words: int = 3
    window: int = 8
    stride: int = 6
    band_rows: int = 1
    miss_chance: float = 1e-4
    percent: int = 80

    def __post_init__(self) -> None:
        if not (
            0 < self.stride < self.window
            and 0 < self.miss_chance < 1
            and 0 < self.percent <= 100
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def segment(self) -> int:
        """The maximum segment length, in shingles, that is guaranteed to fit within one window."""
        return self.window - self.stride + 1

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to satisfy ``miss_chance``."""
        min_similarity = 1 / (self.window + self.segment - 1)
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(min_similarity**self.band_rows))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    config: ScanConfig = ScanConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, the sorted ``licenses`` detected in its text, and their ``matches``.

    ``templates`` are (license, passage) pairs. Words are lowercased runs of letters and digits. The best match for
    each template (the earliest on ties) is reported with its ``containment`` and the zero-based positions of its
    first and last words. Among overlapping matches, only those with the most matching shingles are kept, so a
    versioned notice is not also reported as its license family. Null and empty texts yield empty arrays, and
    duplicate rows yield identical results. Other columns are ignored. Empty input produces empty output.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    templates_df = _build_template_table(docs.sparkSession, templates, config)
    matches = _verify_candidates(
        _retrieve_candidates(texts, templates_df, config), templates_df, config
    )
    match_rank = expr(
        "struct(-match.shingles, match.last_word - match.first_word, match.first_word)"
    )
    best_matches = matches.groupBy("key", "template").agg(
        min_by("match", match_rank).alias("match")
    )
    matches_by_key = best_matches.groupBy("key").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    filtered_matches = coalesce(_drop_weaker_overlaps(col("matches")), array())
    license_names = sort_array(array_distinct("matches.license"))
    scanned = texts.join(matches_by_key, "key", "left").withColumn(
        "matches", filtered_matches
    )
    return scanned.select(
        col("key.id").alias(id_col), license_names.alias("licenses"), "matches"
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, config: ScanConfig) -> Column:
    starts = sequence(lit(1), greatest(size(words) - config.shingle_words + 1, lit(1)))
    return transform(
        starts,
        lambda start: array_join(F.slice(words, start, config.shingle_words), " "),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], config: ScanConfig
) -> DataFrame:
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates of over {MAX_TEMPLATE_CHARS} characters in all need more than one scan"
        )
    rows = [
        {"template": index, "license": name, "text": text}
        for index, (name, text) in enumerate(templates)
    ]
    length_error = raise_error(
        concat(lit("this template is shorter than a shingle: "), "text")
    )
    words = when(
        size(_tokenize("text")) < config.shingle_words, length_error
    ).otherwise(_tokenize("text"))
    return create_small_dataframe(
        spark, rows, "template int, license string, text string"
    ).withColumn("words", words)


def _compute_lsh_buckets(
    df: DataFrame, length: int, stride: int, config: ScanConfig
) -> DataFrame:
    """Explode ``words`` into one row per band and window of ``length`` shingles, with ``start`` and ``bucket``."""
    last_shingle = size("words") - config.shingle_words
    starts = when(last_shingle >= 0, sequence(lit(0), last_shingle, lit(stride)))

    def hash_shingle(position: int) -> Column:
        first_word = least(col("start") + position, last_shingle)
        return xxhash64(
            *(get("words", first_word + i) for i in range(config.shingle_words))
        )

    def min_hash(band_row: int) -> Column:
        return least(
            *(
                xxhash64(col("seed") + band_row, get("run", position))
                for position in range(length)
            )
        )

    seeds = lit(list(range(0, config.bands * config.band_rows, config.band_rows)))
    return (
        df.withColumn("start", explode(starts))
        .withColumn(
            "run", with_pushdown_barrier(array(*map(hash_shingle, range(length))))
        )
        .withColumn("seed", explode(seeds))
        .withColumn("bucket", xxhash64(*map(min_hash, range(config.band_rows))))
    )


def _max_extra_words(config: ScanConfig) -> Column:
    """Return the number of words by which a match may exceed the length of its template's ``words``."""
    return ceil(size("words") * (100 - config.percent) / 100).cast("int")


def _retrieve_candidates(
    texts: DataFrame, templates: DataFrame, config: ScanConfig
) -> DataFrame:
    """Return the candidate ``passage`` around each window that collides with a template segment."""
    padding = config.window + _max_extra_words(config)
    segments = _compute_lsh_buckets(
        templates, config.segment, config.segment, config
    ).select(
        "bucket",
        "template",
        (col("start") + padding).alias("lead"),
        (size("words") + 2 * padding).alias("length"),
    )
    windows = _compute_lsh_buckets(
        texts.select("key", with_pushdown_barrier(_tokenize("text")).alias("words")),
        config.window,
        config.stride,
        config,
    )
    offset = greatest(col("start") - col("lead"), lit(0))
    return (
        windows.join(broadcast(segments), "bucket")
        .select(
            "key",
            "template",
            offset.alias("offset"),
            F.slice("words", offset + 1, "length").alias("passage"),
        )
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, config: ScanConfig
) -> DataFrame:
    """Return the passage spans that meet the containment threshold, each up to template length plus extra words."""
    template_shingles = array_distinct(_build_shingles(col("words"), config)).alias(
        "wanted"
    )
    span_length = (
        size("words") - config.shingle_words + 1 + _max_extra_words(config)
    ).alias("reach")

    def meets_threshold(shared_shingles: Column | str) -> Column:
        return 100 * size(shared_shingles) >= config.percent * size("wanted")

    first_word = col("offset") + col("start")
    match = build_struct(
        first_word=first_word,
        last_word=first_word
        + array_position("stretch", element_at("shared", -1))
        + config.shingle_words
        - 2,
        license=col("license"),
        shingles=size("shared"),
        containment=size("shared") / size("wanted"),
    )
    return (
        candidates.join(
            broadcast(
                templates.select("template", "license", template_shingles, span_length)
            ),
            "template",
        )
        .withColumn(
            "present", with_pushdown_barrier(_build_shingles(col("passage"), config))
        )
        .filter(meets_threshold(array_intersect("present", "wanted")))
        .withColumn("start", explode(sequence(lit(0), size("present") - 1)))
        .withColumn("stretch", F.slice("present", col("start") + 1, "reach"))
        .withColumn(
            "shared", with_pushdown_barrier(array_intersect("stretch", "wanted"))
        )
        .filter(meets_threshold("shared"))
        .select("key", "template", match.alias("match"))
    )


def _drop_weaker_overlaps(matches: Column) -> Column:
    def supersedes(other: Column, match: Column) -> Column:
        overlaps = (other["first_word"] <= match["last_word"]) & (
            match["first_word"] <= other["last_word"]
        )
        return overlaps & (other["shingles"] > match["shingles"])

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: supersedes(other, match))
    )
