"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stampcard.llm.jobs import BYTE_TOKENIZER, SENTENCEPIECE_MODEL, WORD_TOKENIZER
from stampcard.llm.tokenizing import get_tokenizer_path
from tests.support import create_df

BYTE_TOKENIZER_FILE = get_tokenizer_path(BYTE_TOKENIZER)
WORD_TOKENIZER_FILE = get_tokenizer_path(WORD_TOKENIZER)
SENTENCEPIECE_MODEL_FILE = get_tokenizer_path(SENTENCEPIECE_MODEL)

SYLLABLES = {
    "en": "th he an in er on re ed nd ou ing tion wh sh ly".split(),
    "de": "en ch sch ei ung keit zu ber ß ü ge ver ach pf tz".split(),
    "fr": "é è eau oi le que ment eux ai ç tre ier elle aux vi".split(),
}
EDGE_CASE_CHARACTERS = [
    *"  \n\t\r\x0b\x1c\x00\x7f.,'1abÉéΣİ中😀́\x85\xa0 ▁　",
    "'s",
    "the",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "host ids count node line words size spans root start offset sequence_id line_numbers row"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def generate_edge_case_texts() -> dict[int, str | None]:
    """Generate edge-case texts, keyed by document id.

    Covers null, blank, very short, very long and repetitive texts, exact and near duplicates, and
    unusual characters.
    """
    rng = random.Random(1)
    page = "\n".join(generate_text(rng, 40) for _ in range(5))
    passage = generate_text(rng, 60, "fr")
    texts = [None, "", " \n\t", "a", "A", "one two three", "One  TWO\nthree"]
    texts += ["a" * 700, "ab " * 300]
    texts += [page, page, page.upper(), f"{page}\n\n{page}", generate_text(rng, 12_000)]
    texts += [
        replace_random_words(rng, page, num_edits) for num_edits in (1, 2, 3, 4, 6, 30)
    ]
    texts += [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}" for _ in range(4)
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_CHARACTERS, k=rng.randrange(150)))
        for _ in range(25)
    ]
    ids = rng.sample(range(-100, 100), len(texts) - 2) + [-(2**63), 2**63 - 1]
    rng.shuffle(ids)
    return dict(sorted(zip(ids, texts, strict=True)))


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    rows = [(doc_id, text, "en", "site", len(text or "")) for doc_id, text in texts]
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)
