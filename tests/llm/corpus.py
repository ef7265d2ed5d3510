"""Synthetic text data for the corpus tests."""

import random

from halfstar.sources.tables import small_table

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "a b block count ids kept key_0 label n node offset part rank row score serial shard size slot "
    "source text_hash words"
).split()

# Edge cases for whitespace, non-Latin scripts, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   \n\t ",
    "one",
    "  two  spaces   and    more ",
    "line\nbreaks \n and\ttabs\r\n too\x0b\x0c",
    "a▁marker ▁▁ inside▁",
    "it's 's we'll  'd 123 4.5",
    "no\u00a0 break\u2003 em\u3000 wide \u0085 next \u2028 line\x1c x",
    "日本語のテキスト 🙂 ÉCOLE Ünïcode \x00 nul",
    "<s> </s> <unk> a  <|endoftext|>  b<|endoftext|>",
    "x" * 5_000,
    "word " * 3_000,
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return small_table(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df):
    """Add columns whose names collide with operator columns or require quoting."""
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, "dotted.name") if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts plus a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 500_000)]))
    return [
        *rows,
        (100, "same row"),
        (100, "same row"),
        (100, "same id"),
        (None, "no id"),
    ]


def generate_tokenizer_fuzz_texts(n: int) -> list[str]:
    """Generate ``n`` random strings from fragments that affect token boundaries."""
    fragments = [
        *" \n\t\r.,'-_0a9Zsé日🙂  　\u0085\x1c\0",
        *"the ing 's 'll 't ... 1234 <s> <0x41> <|endoftext|>".split(),
        *[" ", "  ", " the"] * 2,
    ]
    rng = random.Random(n)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(n)]
