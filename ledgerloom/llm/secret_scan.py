"""Secret detection: three regexes find high-confidence credentials, and a conditional random field tags the rest."""

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import crf
from ledgerloom.llm.arrays import to_list_array
from ledgerloom.llm.frames import (
    column,
    prepare_workers,
    sanitize_text,
    unique_column_name,
)
from ledgerloom.llm.secret_examples import (
    TrainingExample,
    generate_passage_example,
    generate_config_example,
)
from ledgerloom.llm.secret_features import tokenize
from ledgerloom.llm.spans import (
    bind_once,
    merge_sorted_spans,
    find_matches,
    redact,
    with_max_prior_end,
)

TAGGED = "tagged"
# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

MAX_PASSAGES = 1500
PASSAGE_CHARS = 1500
NUM_SYNTHETIC_FILES = 400
CONTEXT_CHARS = 40
_EXAMPLE_BATCH_SIZE = 200


def train_tagger(
    docs: DataFrame,
    max_passages: int = MAX_PASSAGES,
    seed: int = 0,
    text_col: str = "text",
) -> crf.Crf:
    """Fit the tagger on at most `max_passages` passages of PASSAGE_CHARS characters, sampled from all of `docs`.

    Passages with regex matches are labelled from those matches. The rest are injected with random credentials and
    hard negatives. Synthetic files are also added, so even an empty DataFrame produces a working tagger.
    """
    rng = random.Random(seed)
    examples = [
        (
            TrainingExample(passage, spans, spans)
            if spans
            else generate_passage_example(passage, rng)
        )
        for passage, spans in _sample_passages(
            docs.select(sanitize_text(text_col).alias("text")), max_passages, seed
        )
    ]
    for _ in range(NUM_SYNTHETIC_FILES):
        examples += [generate_config_example(rng), generate_passage_example("", rng)]
    batches = (
        examples[start : start + _EXAMPLE_BATCH_SIZE]
        for start in range(0, len(examples), _EXAMPLE_BATCH_SIZE)
    )
    return crf.fit(
        *(
            np.concatenate(parts, axis=-1)
            for parts in zip(*map(_build_training_data, batches))
        )
    )


def find_secrets(
    docs: DataFrame, tagger: crf.Crf, text_col: str = "text", name: str = "secrets"
) -> DataFrame:
    """Add a column `name` of (kind, start, end) spans: all regex matches, plus tagged spans they don't cover.

    Spans may overlap and are sorted by start, then in PATTERNS order, with `tagged` last. An assignment's span
    includes the key name. Null or empty texts have no spans, and long texts are not truncated. Ties between tags
    resolve to OUTSIDE. All rows are preserved, including duplicates, and empty input gives empty output. Other
    columns pass through, except that an existing column called `name` is replaced. Does not trigger a shuffle.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("array<struct<start int, end int>>")
    def tag(texts: pa.Array) -> pa.Array:
        return predict_secret_spans(broadcast_tagger.value, texts)

    temp_col = unique_column_name(docs, "tagged")
    tagged_spans = _label_spans(TAGGED, F.col(temp_col))
    spans = bind_once(
        sanitize_text(text_col),
        lambda text: merge_sorted_spans(
            *(_label_spans(k, _find_pattern_matches(text, k)) for k in PATTERNS),
            tagged_spans
        ),
    )
    deduplicated = F.filter(
        with_max_prior_end(spans),
        lambda x: (x["span"]["kind"] != TAGGED) | (x["span"]["end"] > x["reach"]),
    )
    return (
        docs.withColumn(temp_col, tag.asNondeterministic()(sanitize_text(text_col)))
        .withColumn(name, deduplicated["span"])
        .drop(temp_col)
    )


def redact_secrets(
    docs: DataFrame, tagger: crf.Crf, text_col: str = "text"
) -> DataFrame:
    """Replace spans detected by `find_secrets` with [SECRET]. Texts without secrets, including nulls, are unchanged."""
    spans_col = unique_column_name(docs, "secrets")
    redacted = redact(column(text_col), _label_spans("secret", F.col(spans_col)))
    return (
        find_secrets(docs, tagger, text_col, spans_col)
        .withColumn(text_col, redacted)
        .drop(spans_col)
    )


def predict_secret_spans(tagger: crf.Crf, texts: pa.Array) -> pa.Array:
    """Return the (start, end) spans in each text that Viterbi decoding labels as secrets."""
    tokens = tokenize(texts)
    tags = tagger.tag(tokens.features, tokens.line_starts)
    is_secret = tags != crf.OUTSIDE
    continues_span = (tags == crf.INSIDE) & np.roll(is_secret, 1) & ~tokens.line_starts
    first_tokens = np.flatnonzero(is_secret & ~continues_span)
    last_tokens = np.flatnonzero(is_secret & ~np.roll(continues_span, -1))
    bounds = [
        tokens.starts[first_tokens].astype(np.int32),
        tokens.ends[last_tokens].astype(np.int32),
    ]
    offsets = np.searchsorted(tokens.texts[first_tokens], np.arange(len(texts) + 1))
    return to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)


def _find_pattern_matches(text: Column, kind: str) -> Column:
    pattern, _, min_length = PATTERNS[kind]
    return F.filter(
        find_matches(text, pattern),
        lambda match: _secret_length(match, kind) >= min_length,
    )


def _secret_length(match: Column, kind: str) -> Column:
    pattern, group, _ = PATTERNS[kind]
    return F.length(F.regexp_extract(match["value"], pattern, group))


def _label_spans(kind: str, spans: Column) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _sample_passages(texts: DataFrame, max_passages: int, seed: int) -> list:
    """Sample (passage, regex-matched secret spans) rows. Each text's hash determines its selection and offset."""

    def find_secret_spans(kind: str) -> Column:
        matches = _find_pattern_matches(F.col("passage"), kind)
        return F.transform(
            matches,
            lambda match: F.array(
                match["end"] - _secret_length(match, kind), match["end"]
            ),
        )

    text_hash = F.xxhash64(F.lit(seed), "text")
    start = 1 + F.pmod(
        F.xxhash64(text_hash),
        F.greatest(F.length("text") - PASSAGE_CHARS + 1, F.lit(1)),
    )
    passages = (
        texts.filter(F.pmod(text_hash, max(texts.count(), 1)) < 2 * max_passages)
        .select(F.substring("text", start.cast("int"), PASSAGE_CHARS).alias("passage"))
        .distinct()
        .orderBy(F.xxhash64("passage"), "passage")
        .limit(max_passages)
    )
    return sorted(
        passages.select(
            "passage", F.concat(*map(find_secret_spans, PATTERNS))
        ).collect()
    )


def _build_training_data(
    examples: Sequence[TrainingExample],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features, tags and sequence starts for tokens near labelled spans. Features use the full text."""
    tokens = tokenize(pa.array([example.text for example in examples]))
    tags = np.full(len(tokens.texts), crf.OUTSIDE)
    is_selected = np.zeros(len(tokens.texts), bool)
    offsets = np.searchsorted(tokens.texts, np.arange(len(examples) + 1))
    for example, token_slice in zip(examples, map(slice, offsets, offsets[1:])):
        starts = tokens.starts[token_slice]
        ends = tokens.ends[token_slice]
        for start, end in example.notable:
            is_selected[token_slice] |= (ends > start - CONTEXT_CHARS) & (
                starts < end + CONTEXT_CHARS
            )
        for start, end in sorted(example.secrets, reverse=True):
            span_tokens = np.flatnonzero((ends > start) & (starts < end))
            tags[token_slice][span_tokens] = crf.INSIDE
            tags[token_slice][span_tokens[:1]] = crf.BEGIN
    sequence_starts = tokens.line_starts | ~np.roll(is_selected, 1)
    return (
        tokens.features[:, is_selected],
        tags[is_selected],
        sequence_starts[is_selected],
    )
