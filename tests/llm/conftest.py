"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

from made_up_texts import prose

@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, shared passages, empty, blank, null and long texts, repeated and missing ids."""
    base, passage = prose(1, 120), prose(2, 45)
    edited = base.split()
    texts = [(k, prose(100 + k, 30 + 7 * k)) for k in range(12)]
    for k in range(12, 40):
        words = list(edited)
        for place in random.Random(k).sample(range(120), k % 7):
            words[place] = "changed"
        texts.append((k, " ".join(words)))
    texts += [(k, f"{prose(k, 30)}\n{passage}  {prose(k + 50, 20)}") for k in range(40, 48)]
    texts += [(48, None), (49, ""), (50, " \t\n"), (51, "one two"), (52, "ONE two"), (53, base), (53, base), (54, prose(7, 6000))]
    texts += [(None, prose(8, 50)), (55, "x" * 3000), (56, f"{passage}\u00a0{passage} {passage}"), (57, "é\u0301 <|endoftext|> don't")]
    rows = [(i, t, "en", 7) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, score int")
