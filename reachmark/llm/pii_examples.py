"""Generate synthetic training data for the PII tagger, since corpora come without PII labels.

Synthetic PII values and hard negatives (similar-looking values that are not PII) are inserted into
snippets from the corpus. Any regex pattern matches in the snippets are labelled as well.
"""

import random
import re
import string
from collections.abc import Sequence

from reachmark.llm.pii_patterns import Span, is_card_number, find_pattern_spans

# Template syntax: angle brackets mark the PII span. ``{name}`` expands to a vocabulary entry, a
# snippet ``word`` or a valid ``card`` number. ``{9:4}`` expands to four characters of class 9.
_VOCABULARIES = {
    "given": "Anna Carlos David Elena Emma Hans James John Julia Laura Luis Maria Marie Mary "
    "Michael Mohammed Peter Pierre Priya Robert Sarah Sofia Thomas Wei",
    "family": "Brown Chen Dubois Garcia Johnson Khan Kim Lopez Martin Miller Müller Nguyen Patel "
    "Rossi Schmidt Smith",
    "title": "Mr. Mrs. Ms. Dr. Prof. Mr Ms Dr",
    "street": "Street Avenue Road Lane Drive Boulevard St Ave Rd",
    "month": "January February March April May June July August "
    "September October November December",
    "tld": "com org net de fr es",
    "call": "call phone phone: tel. tel: fax mobile:",
    "key": "password passwd pwd secret token api_key apikey access_token",
    "ref": "order invoice ticket serial ref. no. item batch",
    "unit": "km kg percent people years dollars MB",
    "setting": "width size count page mode timeout color",
}
_CHARACTER_CLASSES = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "B": string.ascii_uppercase + "234567",
    "L": string.ascii_letters,
    "z": string.ascii_letters + string.digits,
}
_TEMPLATES = {
    "email": (
        "<{word}.{9:2}@{word}.example.{tld}>",
        "<{word} at {word} dot {tld}>",
        "<{word} [at] {word} [dot] {tld}>",
        "<{word}(at){word}.{tld}>",
    ),
    "ip": (
        "<1{9:2}.{9:2}.{9:1}.{9:2}>",
        "<2001:db8:{x:4}:{x:4}:{x:4}:{x:4}:{x:4}:{x:4}>",
    ),
    "card": (
        "<{card}>",
        "card <{9:4} {9:4} {9:4} {9:4}>",
        "card number <{9:16}>",
        "<3{9:3} {9:6} {9:5}>",
    ),
    "phone": (
        "<+1 ({9:3}) {9:3}-{9:4}>",
        "<+{9:2} {9:3} {9:7}>",
        "<({9:3}) {9:3}-{9:4}>",
        "<{9:3}-{9:3}-{9:4}>",
        "{call} <{9:3}.{9:3}.{9:4}>",
        "{call} <0{9:3} {9:7}>",
        "<0{9:1} {9:2} {9:2} {9:2} {9:2}>",
    ),
    "person": (
        "<{given} {family}>",
        "{title} <{given} {Word}>",
        "{title} <{Word} {Word}>",
        "{title} <{family}>",
        "{title} <{Word}>",
        "my name is <{Word} {Word}>",
        "Dear <{Word} {Word}>,",
    ),
    "address": (
        "<{9:2} {Word} {street}>",
        "<{9:3} {Word} {street}>",
        "<{9:4} {Word} {Word} {street}>",
        "<{9:2} rue {Word}>",
    ),
    "birth_date": (
        "born on <19{9:2}-0{9:1}-1{9:1}>",
        "born <{month} 1{9:1}, 19{9:2}>",
        "date of birth: <1{9:1}/0{9:1}/19{9:2}>",
        "DOB <2{9:1}.0{9:1}.19{9:2}>",
    ),
    "national_id": ("<{9:3}-{9:2}-{9:4}>", "SSN <{9:9}>", "passport <{A:1}{9:8}>"),
    "account": (
        "<{A:2}{9:2} {9:4} {9:4} {9:4} {9:4} {9:2}>",
        "IBAN <{A:2}{9:20}>",
        "account number <{9:10}>",
    ),
    "secret": (
        "{key}=<{x:18}>",
        "{key}=<{z:12}>",
        "{key}: <{z:24}>",
        "{key}: <{L:24}>",
        "{key}: <{a:20}>",
        '{key} = "<{x:40}>"',
        '{key} = "<{z:32}>"',
        "<AKIA{B:16}>",
        "<AKIA{A:16}>",
        "Bearer <{z:40}>",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "Version {9:1}.{9:1}.",
    "version {9:1}.",
    "v{9:1}.{9:2}.{9:1}",
    "{9:1}.{9:1}.{9:4}.{9:3}",
    "under the {Word} {Word} License, version {9:1}.",
    "under the {A:3} {Word} {Word} {Word}",
    "{A:2} {A:2}-{A:2} {9:1}.{9:1}.",
    "{Word} {Word}",
    "{Word} {Word} {Word} {Word} {Word}",
    "{Word} {Word} {Word} {a:1} {a:2}",
    "{word}. {Word} {Word}",
    "{A:7}!! {A:3}!! {A:20}!!",
    "{A:18}",
    "in 19{9:2}",
    "on 20{9:2}-0{9:1}-1{9:1}",
    "1{9:1}/0{9:1}/20{9:2}",
    "{month} 1{9:1}, 20{9:2}",
    "at 1{9:1}:{9:2}",
    "${9:3}.{9:2}",
    "{9:1},{9:3},{9:3} {unit}",
    "{9:2} {unit}",
    "{9:3}",
    "{9:2} {9:3} {9:1} {9:2}",
    "pages {9:3}-{9:3}",
    "{ref} {9:9}",
    "{ref} {9:10}",
    "{9:16}",
    "{9:4} {9:4} {9:4} {9:4}",
    "ISBN 978-{9:1}-{9:3}-{9:5}-{9:1}",
    "commit {x:40}",
    "{setting}={9:3}",
    '{setting} = "{word}"',
    "the {key} {word}",
    "{word} dot {word}",
    "{word} at {word} {word} {tld}",
)
_CONTEXT_WORD_COUNTS = (0, 1, 3, 4, 8)
_VALUE_SEPARATORS = (" ", " ", " ", ", ", ". ")
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+))?\}")


def generate_synthetic_examples(
    snippets: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate short texts with labelled PII spans. About half the inserted values are not PII."""
    rng = random.Random(seed)
    tokenized_snippets = [
        words for snippet in snippets if (words := snippet.split())
    ] or [["text"]]
    return [
        _generate_example(rng, rng.choice(tokenized_snippets)) for _ in range(count)
    ]


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    def sample_context() -> str:
        start = rng.randrange(len(words))
        return "".join(
            f"{word} "
            for word in words[start : start + rng.choice(_CONTEXT_WORD_COUNTS)]
        )

    def fill_placeholder(match: re.Match) -> str:
        name, count = match.groups()
        if count:
            return "".join(rng.choices(_CHARACTER_CLASSES[name], k=int(count)))
        if name == "card":
            prefix = "".join(rng.choices(string.digits, k=15))
            return next(
                filter(is_card_number, (prefix + digit for digit in string.digits))
            )
        if name in _VOCABULARIES:
            return rng.choice(_VOCABULARIES[name].split())
        word = re.sub("[^a-z]", "", rng.choice(words).lower())
        word += "".join(rng.choices(_CHARACTER_CLASSES["a"], k=max(0, 3 - len(word))))
        return word.capitalize() if name == "Word" else word

    text, spans = sample_context(), []
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice(list(_TEMPLATES))
        rendered = _PLACEHOLDER_PATTERN.sub(
            fill_placeholder,
            rng.choice(rng.choice((_TEMPLATES[kind], _HARD_NEGATIVE_TEMPLATES))),
        )
        if "<" in rendered:
            start, end = rendered.index("<"), rendered.index(">") - 1
            spans.append(Span(kind, len(text) + start, len(text) + end))
        text += (
            re.sub("[<>]", "", rendered)
            + rng.choice(_VALUE_SEPARATORS)
            + sample_context()
        )
    for pattern_span in find_pattern_spans(text):
        if all(
            pattern_span.end <= span.start or span.end <= pattern_span.start
            for span in spans
        ):
            spans.append(pattern_span)
    return text, spans
