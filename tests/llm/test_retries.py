"""Test that operators that index, count or materialize rows return the same results after task retries."""

from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext

from deskpulse.llm.inner_products import top_inner_products
from deskpulse.llm.jaccard_join import similarity_classes
from deskpulse.llm.neighbours import nearest_neighbours
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.queries import BYTE_BPE_FILE, resolve_tokenizer_path
from deskpulse.llm.repeats import remove_repeats
from deskpulse.llm.sharding import assign_shards, build_uniform_layout
from tests.llm.corpora import documents, make_near_duplicate, embeddings, make_prose


def inject_task_failures(rows):
    """Return the same rows, simulating a failure halfway through the first batch of each task's first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise ConnectionError("lost on purpose")
            yield batch

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def assert_retry_safe(operator, rows):
    expected = sorted(operator(rows).collect())
    assert (
        expected and sorted(operator(inject_task_failures(rows)).collect()) == expected
    )


def packed(rows):
    return pack_documents(
        rows, resolve_tokenizer_path(BYTE_BPE_FILE), sequence_length=256
    )


@pytest.mark.parametrize(
    "operator",
    [
        packed,
        partial(assign_shards, layout=build_uniform_layout(4)),
        remove_repeats,
        similarity_classes,
    ],
    ids=["packing", "sharding", "repeats", "near copies"],
)
def test_document_operators_are_retry_safe(spark, operator):
    texts = [make_prose(n, 120) for n in range(30)]
    texts += [texts[0], make_near_duplicate(texts[1], 0, 1)]
    assert_retry_safe(operator, documents(spark, enumerate(texts)))


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_vector_searches_are_retry_safe(spark, search):
    vectors_df = embeddings(
        spark, enumerate(np.random.default_rng(0).normal(size=(60, 4)).tolist())
    )
    assert_retry_safe(lambda rows: search(rows, rows, 3), vectors_df)
