"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = """block component content count identity key kept leader node number part position row run score
    shard size slot stream toxic weight""".split()


def random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_replacements):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def lowercase_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def document(doc_id, text, source="web"):
    return (doc_id, text, "en", source, None if text is None else len(text))


def documents(spark, records):
    return table(spark, records, DOCUMENTS)


def documents_from_texts(spark, texts):
    return documents(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("unrelated") for name in CLASHING_NAMES if name not in df.columns}
    )


EDGE_CASE_DOCUMENTS = [
    document(9001, None),
    document(9002, ""),
    document(9003, " \t\n"),
    document(9004, "Ünï cödé 😀 İSTANBUL ΟΔΟΣ \x00 end"),
    document(9005, random_text(9005, 60_000), source=None),
    *[document(9006, random_text(9006, 30))] * 3,
    document(9007, random_text(9007, 30)),
    document(9007, random_text(9008, 30)),
    document(None, random_text(9009, 30)),
    (None, None, None, None, None),
]
