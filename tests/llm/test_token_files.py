import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomlake.llm import dac, recipe
from roomlake.llm.files import TaskFolder
from roomlake.llm.token_files import read_tokens, lookup_tokens, write_tokens
from roomlake.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text
from tests.support import collect_sorted_rows
from tests.support import override_spark_conf as session_settings


def reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.sampled_from([0, 1, 63, 64, 65, 511, 512, 513, 3000]),
    st.sampled_from([None, [32], [8, 8, 8, 8], [1, 2, 29], [31, 1]]),
    st.integers(0, 2**32),
)
@settings(deadline=None, database=None)
def test_dac_round_trips_with_random_access(count, widths, seed):
    rng = np.random.default_rng(seed)
    values = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        np.uint32
    )
    codes = dac.DirectlyAddressableCodes(dac.encode(values, widths))
    positions, (start, stop) = rng.permutation(count), sorted(
        rng.integers(count + 1, size=2)
    )
    assert len(codes) == count
    assert np.array_equal(codes.take(positions), values[positions])
    assert np.array_equal(codes.slice(start, stop), values[start:stop])


def test_dac_compresses_small_values_and_rejects_invalid_input():
    values = np.array([3] * 9_900 + [50_000] * 100, np.uint32)
    encoded = dac.encode(values)
    assert dac.find_optimal_widths(values) == [2, 14] and len(encoded) < 0.45 * len(
        values
    )
    with pytest.raises(IndexError):
        dac.DirectlyAddressableCodes(encoded).take([10_000])
    with pytest.raises(ValueError):
        dac.DirectlyAddressableCodes(encoded[:-8])
    with pytest.raises(ValueError):
        dac.encode(values, [8])


@pytest.mark.parametrize("file", [recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_tokenizer(file):
    path = recipe.tokenizer_path().with_name(file)
    encoder = TextEncoder(path.read_text(encoding="utf-8"))
    reference_encode = reference_encoder(path)
    fragments = [
        *" \n\t\r\x0b\x00\x1c\x85\xa0  　",
        " ",
        " ",
        "'s",
        "'",
        "the",
        "Él",
        "12",
    ]
    fragments += ["!?", "😀", "한", "—", "<|endoftext|>"]
    rng = random.Random(5)
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(reference_encode, texts)
        )


def test_token_files_store_all_documents_in_order_and_support_lookup(spark, tmp_path):
    docs = documents(
        spark,
        [*[(n * 37 % 101 - 9, make_text(n, n)) for n in range(100)], *EDGE_CASE_ROWS],
    )
    output_dir = f"{tmp_path}/tokens"
    reference_encode = reference_encoder(recipe.tokenizer_path())
    multi_file_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    with session_settings(spark, multi_file_conf):
        manifest = write_tokens(
            docs, output_dir, recipe.tokenizer_path(), end_id=0, file_tokens=500
        )
    assert manifest.count() > 4

    token_stream, expected = [], []
    for row in docs.orderBy("doc_id", F.xxhash64("text")).collect():
        ids = [*reference_encode(row.text), 0]
        expected.append(
            (len(token_stream), row.doc_id, len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert (
        collect_sorted_rows(
            read_tokens(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
        )
        == expected
    )

    positions = spark.range(-13, len(token_stream) + 50, 13).toDF("position")
    assert (
        collect_sorted_rows(lookup_tokens(positions, output_dir))
        == list(enumerate(token_stream))[::13]
    )


def test_empty_input_writes_no_tokens(spark, tmp_path):
    manifest = write_tokens(
        documents(spark, []), f"{tmp_path}/t", recipe.tokenizer_path(), 0
    )
    assert manifest.count() == read_tokens(spark, f"{tmp_path}/t").count() == 0


def test_task_writes_are_atomic_and_retries_are_idempotent(spark, tmp_path):
    folder = TaskFolder.new(spark, f"{tmp_path}/files")
    with pytest.raises(InterruptedError), folder.writing("a.dac") as file:
        file.write(b"half")
        raise InterruptedError("stopped by the test")
    assert folder.listing(spark, "*").count() == 0
    for _ in range(2):
        with folder.writing("a.dac") as file:
            file.write(b"whole")
    assert collect_sorted_rows(folder.listing(spark, "*"), "file") == ["a.dac"]
    assert folder.open("a.dac").read() == b"whole"
