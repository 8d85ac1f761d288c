"""Generate synthetic training examples for the PII tagger from an unlabelled corpus.

Synthetic PII mentions and similar-looking negatives are inserted into corpus passages. Names are capitalised words
sampled from the corpus itself, so the tagger has to learn their context and cannot memorise a list of names.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from moodwire.llm.pii_patterns import Span

Example = tuple[str, list[Span]]

# Context cues that introduce a PII value, in English, German, French and Spanish.
_CUE_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mr {}",
            "Mrs. {}",
            "Mrs {}",
            "Ms. {}",
            "Ms {}",
            "Dr. {}",
            "Dr {}",
            "Prof. {}",
            "Dear {},",
        ),
        *(
            "my name is {}",
            "Name: {}",
            "Author: {}",
            "written by {}",
            "signed by {}",
            "contact {}",
            "Regards, {}",
        ),
        *(
            "Herr {}",
            "Frau {}",
            "ich heiße {}",
            "Monsieur {}",
            "Madame {}",
            "je m'appelle {}",
        ),
        *("Señor {}", "Señora {}", "me llamo {}"),
    ),
    "card": (
        "card number {}",
        "credit card {}",
        "card: {}",
        "Visa {}",
        "Kreditkarte {}",
        "carte {}",
        "tarjeta {}",
    ),
    "phone": (
        "phone {}",
        "Phone: {}",
        "Tel. {}",
        "call {}",
        "call me at {}",
        "mobile: {}",
        "fax {}",
        "Telefon {}",
    ),
    "secret": (
        'token = "{}"',
        "token: {}",
        'api_key = "{}"',
        "key={}",
        "secret: '{}'",
        "password: {}",
        "Bearer {}",
    ),
    "id": (
        "SSN {}",
        "SSN: {}",
        "social security number {}",
        "passport {}",
        "passport no. {}",
        "tax ID {}",
        "DNI {}",
    ),
}
# Templates for negative examples: capitalised words and numbers that are not PII.
_NEGATIVE_WORD_TEMPLATES = (
    "in {}",
    "this is {}",
    "made by {}",
    "at {},",
    "the {}",
    "Title: {}",
    "etc. {}",
    "and so, {}",
    "{}",
)
_NEGATIVE_NUMBER_TEMPLATES = (
    "order number {}",
    "ISBN {}",
    "page {}",
    "total: {}",
    'commit = "{}"',
    "at {}",
    "no. {}",
    "{}",
    "{}",
)
# Format placeholders: # is a digit, @ an uppercase letter, % a hex digit and * an alphanumeric character.
_PII_FORMATS = {
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "###-####",
        "0### #######",
        "+# (###) ###-####",
    ),
    "secret": (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 23 + "#",
        "*" * 39 + "#",
        "@" * 16 + "####",
        "*" * 8 + "##",
    ),
    "id": ("###-##-####", "@########", "########@", "#" * 9),
}
_NEGATIVE_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#.#",
    "#.##.#",
    "####-##-##",
    "##:##",
    "#" * 13,
    "#" * 16,
    "%" * 40,
)
_PASSAGE_WORDS = 120


def generate_synthetic_examples(
    texts: Sequence[str], n_examples: int, seed: int = 0
) -> Iterator[Example]:
    """Yield passages of ``texts`` with synthetic mentions inserted, and their spans as UTF-8 byte offsets.

    Output is deterministic for a given ``seed``. Words containing a digit or an at sign are removed first, since they
    could be unlabelled PII.
    """
    rng = random.Random(seed)
    corpus = [
        [
            word
            for word in re.findall(r"\S+\s", f"{text} ")
            if not re.search(r"[0-9@]", word)
        ]
        for text in texts
    ]
    corpus = [doc for doc in corpus if doc] + [_generate_filler(rng) for _ in range(20)]
    vocabulary = sorted(
        {
            word.capitalize()
            for doc in corpus
            for word in re.findall(r"[^\W\d_]{3,}", "".join(doc))
        }
    )
    for _ in range(n_examples):
        doc = rng.choice(corpus)
        start = rng.randrange(max(1, len(doc) - _PASSAGE_WORDS))
        parts = [(word, "", None, "") for word in doc[start : start + _PASSAGE_WORDS]]
        for template, value, kind in _generate_mentions(rng, vocabulary):
            prefix, suffix = template.split("{}")
            parts.insert(
                rng.randint(0, len(parts)),
                (prefix, value, kind, suffix + rng.choice([" ", " ", ", ", ". "])),
            )
        yield _assemble_example(parts)


def _generate_filler(rng: random.Random) -> list[str]:
    """Generate sentences of random letters, so that a nearly empty corpus still produces examples."""
    words = []
    while len(words) < _PASSAGE_WORDS:
        lengths = rng.choices(range(2, 10), k=rng.randint(1, 15))
        sentence = [
            "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
        ]
        words += [f"{word} " for word in f"{' '.join(sentence).capitalize()}.".split()]
    return words


def _generate_mentions(
    rng: random.Random, vocabulary: Sequence[str]
) -> Iterator[tuple[str, str, str | None]]:
    """Yield (template, value, kind) per mention. Each value appears once with a cue and may recur without one."""
    for kind, templates in (
        ("name", _CUE_TEMPLATES["name"]),
        (None, _NEGATIVE_WORD_TEMPLATES),
    ):
        name = rng.sample(vocabulary, rng.choice([1, 2, 2]))
        yield rng.choice(templates), " ".join(name), kind
        for _ in range(rng.randint(0, 3)):
            yield "{}", rng.choice(
                [name[0], name[-1], name[-1], name[-1].upper(), " ".join(name)]
            ), kind
    if rng.random() < 0.3:
        # Hard negatives that mimic headings and menus: capitalisation and repetition alone do not indicate a name.
        heading_words = rng.sample(vocabulary, rng.randint(1, 6))
        for _ in range(rng.randint(1, 8)):
            yield "{}", rng.choice([str, str.upper])(
                " ".join(rng.choices(heading_words, k=rng.randint(1, 8)))
            ), None
    pii_kind = rng.choice(list(_PII_FORMATS))
    for kind, templates in (
        (pii_kind, _CUE_TEMPLATES[pii_kind]),
        (None, _NEGATIVE_NUMBER_TEMPLATES),
        (None, _NEGATIVE_NUMBER_TEMPLATES),
    ):
        value = _fill_format(rng, rng.choice(_PII_FORMATS.get(kind, _NEGATIVE_FORMATS)))
        yield rng.choice(templates), value, kind
        if rng.random() < 0.3:
            yield "{}", value, kind


def _fill_format(rng: random.Random, value_format: str) -> str:
    alphabets = {
        "#": string.digits,
        "@": string.ascii_uppercase,
        "%": string.hexdigits[:16],
        "*": string.ascii_letters + string.digits,
    }
    return "".join(rng.choice(alphabets.get(symbol, symbol)) for symbol in value_format)


def _assemble_example(parts: list[tuple[str, str, str | None, str]]) -> Example:
    text, spans = bytearray(), []
    for prefix, value, kind, suffix in parts:
        text += prefix.encode()
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value.encode())))
        text += (value + suffix).encode()
    return text.decode(), spans
