"""Test PII patterns against reference regexes, the CRF against enumeration, and the tagger.

All names, numbers, addresses and credentials in this module are synthetic test data.
"""

import math
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachmark.llm.pii import PiiTagger, detect_pii, fit_tagger, mask_pii
from reachmark.llm.pii_examples import generate_synthetic_examples
from reachmark.llm.pii_patterns import find_pattern_spans
from reachmark.llm.semi_crf import SemiMarkovCrf, valid_span_mask
from reachmark.llm.stages import read_dataset
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "_",
    "+",
    " ",
    "(",
    "é",
    "1",
    "25",
    "256",
    "007",
    "x@y.z",
    "1.2.",
    "4111" * 2,
]


def is_luhn_valid(digits: str) -> bool:
    doubled = (
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(digits[::-1])
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def find_pii_reference(text: str) -> list[tuple]:
    validators = {
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        ): lambda value, digits: True,
        ("ip", r"[0-9]+(\.[0-9]+){3}"): lambda value, _: max(map(int, value.split(".")))
        <= 255,
        ("card", r"[0-9]([ -]?[0-9])+"): lambda _, digits: 16 <= len(digits) <= 19
        and is_luhn_valid(digits),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]"): lambda _, digits: 8 <= len(digits) <= 15,
    }
    return [
        (entity_type, *match.span())
        for (entity_type, pattern), is_valid in validators.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(create_documents_df(spark, make_edge_case_documents()))


@settings(deadline=None, max_examples=1500, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111 1111-1111 1111"]), max_size=25
    ).map("".join)
)
def test_pattern_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_pattern_spans(text)] == find_pii_reference(text)


def test_long_character_runs_do_not_take_quadratic_time(tagger):
    start_time = time.process_time()
    texts = ["a" * 10**6 + " x@y.z", "7" * 10**6, "0" * 9000 + "1.2.3.4", "@a" * 50_000]
    assert [
        sum(x.by_pattern for x in spans) for spans in tagger.spans(pa.array(texts))
    ] == [1, 0, 1, 0]
    assert time.process_time() - start_time < 20


def enumerate_labellings(length: int, start: int = 0):
    """Yield every labelling of a sequence with two entity types and spans of up to three tokens."""
    if start == length:
        yield []
        return
    yield from enumerate_labellings(length, start + 1)
    for end in range(start + 1, min(start + 3, length) + 1):
        for entity_type in 0, 1:
            yield from (
                [(start, end, entity_type), *rest]
                for rest in enumerate_labellings(length, end)
            )


@pytest.mark.parametrize("seed", range(8))
def test_crf_dynamic_programming_matches_enumeration(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 6, 15])
    crf = SemiMarkovCrf(rng.normal(-0.5, 1.5, (45, 2)), rng.normal(size=(2, 2)))
    scores = crf.scores(np.arange(45).reshape(15, 3, 1), valid_span_mask(offsets, 3))

    def score_labelling(labelling: list[tuple]) -> float:
        transitions = [
            (a[2], b[2]) for a, b in zip(labelling, labelling[1:]) if a[1] == b[0]
        ]
        emission_score = sum(
            scores[start, end - start - 1, entity_type]
            for start, end, entity_type in labelling
        )
        return emission_score + sum(crf.transitions[pair] for pair in transitions)

    best = crf.best_labelling(crf.candidates(scores[:6]))
    assert [(x.start, x.end, x.kind) for x in best] == max(
        enumerate_labellings(6), key=score_labelling
    )
    expected = np.zeros((6, 3, 2))
    normalizer = sum(math.exp(score_labelling(x)) for x in enumerate_labellings(6))
    for labelling in enumerate_labellings(6):
        for start, end, entity_type in labelling:
            expected[start, end - start - 1, entity_type] += (
                math.exp(score_labelling(labelling)) / normalizer
            )
    assert crf.marginals(scores, offsets)[0][:6] == pytest.approx(expected)


def test_detects_held_out_entities_with_correct_boundaries_and_types(tagger):
    examples = generate_synthetic_examples(
        [generate_text(n, 60, ["zu", "ox", "ber"]) for n in range(50)], 1500, seed=9
    )
    predictions = tagger.spans(pa.array([text for text, _ in examples]))
    expected = {
        (n, *span[:3]) for n, (_, spans) in enumerate(examples) for span in spans
    }
    actual = {(n, *span[:3]) for n, spans in enumerate(predictions) for span in spans}
    assert len(actual & expected) > 0.94 * max(len(actual), len(expected))


def test_does_not_flag_text_surrounding_pii(spark, large_sample_dir):
    docs_df = read_dataset(spark, large_sample_dir, "documents")
    spans_df = (
        detect_pii(docs_df, fit_tagger(docs_df))
        .join(docs_df, "doc_id")
        .where("size(spans) > 0")
    )
    detected = [
        row.text[span.start : span.end]
        for row in spans_df.collect()
        for span in row.spans
    ]
    assert (
        len(detected) > 200
        and [value for value in detected if not re.search("[0-9]|AKIA", value)] == []
    )


REDACTION_CASES = {
    "write to ada.9@mail.example.com, or 10.0.0.1": "write to [EMAIL], or [IP]",
    "ring +1 (555) 555-0100 4111111111111111 now": "ring [PHONE] [CARD] now",
    "😀 then ring (555) 555-0199 today": "😀 then ring [PHONE] today",
    "we met Dr. Quillon Varnish at 742 Evergreen Avenue": "we met Dr. [PERSON] at [ADDRESS]",
    "her number is 078-05-1120 and": "her number is [NATIONAL_ID] and",
    "so password=0a1b2c3d4e5f6a7b8c was set": "so password=[SECRET] was set",
    "mail quill [at] example [dot] org please": "mail [EMAIL] please",
    "Licensed under the Apache License, Version 2.0.": (
        "Licensed under the Apache License, Version 2.0."
    ),
    "in 1987 about 40 people paid $12.50": "in 1987 about 40 people paid $12.50",
}


def test_masking_replaces_only_pii(spark, tagger):
    docs_df = create_documents_df(
        spark, [*make_edge_case_documents(), *enumerate(REDACTION_CASES, 100)]
    )
    masked_df = mask_pii(docs_df, tagger)
    expected = Counter(
        [*make_edge_case_documents(), *enumerate(REDACTION_CASES.values(), 100)]
    )
    assert (
        to_multiset(masked_df, "doc_id", "text") == expected
        and masked_df.columns == docs_df.columns
    )


def test_masks_pii_without_digits_or_symbols(spark, tagger):
    # The names and the secret are synthetic test data.
    cases = {
        "Dear Émile Varnish, hello": "Dear [PERSON], hello",
        "my name is Luis Álvarez": "my name is [PERSON]",
        "we met Maria\nGarcia today": "we met [PERSON] today",
    }
    for keyword in "api_key", "access_token", "pwd", "Password":
        cases[f"so {keyword}: kTqWzzRbnYLpacXeuHHmdVos was set"] = (
            f"so {keyword}: [SECRET] was set"
        )
    masked_df = mask_pii(create_documents_df(spark, enumerate(cases)), tagger)
    assert to_multiset(masked_df, "doc_id", "text") == Counter(
        enumerate(cases.values())
    )


def test_pruning_matches_exhaustive_span_scoring(tagger, monkeypatch):
    examples = generate_synthetic_examples(
        [generate_text(n, 60) for n in range(50)], 1500, seed=5
    )
    texts = pa.array(
        [text for text, _ in examples]
        + [text for _, text in make_edge_case_documents()]
    )
    spans_with_pruning = tagger.spans(texts)
    monkeypatch.setattr(
        PiiTagger, "_hopeful", lambda self, tokens, span_mask: np.arange(len(span_mask))
    )
    assert spans_with_pruning == tagger.spans(texts)


@pytest.mark.parametrize("texts", [[], [None], ["", " \n"]])
def test_texts_without_tokens_have_no_spans(tagger, texts):
    assert tagger.spans(pa.array(texts, pa.string())) == [[] for _ in texts]


def test_detection_preserves_pattern_spans_for_every_row(spark, tagger):
    documents = [
        *make_edge_case_documents(),
        *enumerate(REDACTION_CASES, 100),
        (None, "+1.2.3.44444 1.2.3.4@a.b"),
    ]
    rows = detect_pii(create_documents_df(spark, documents), tagger).collect()
    actual = Counter(
        (row.doc_id, *(x[:3] for x in row.spans if x.by_pattern)) for row in rows
    )
    assert actual == Counter(
        (doc_id, *find_pii_reference(text or "")) for doc_id, text in documents
    )


def test_fits_tagger_on_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert detect_pii(docs_df, fit_tagger(docs_df, examples=100)).collect() == []
