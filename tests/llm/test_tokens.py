"""Test that each Python worker caches its encoder across tasks."""

import os
import uuid

import pyarrow as pa

from reelmerge.llm.tokens import read_tokenizer, make_encoder_getter
from tests.support import collect_rows


def test_tokenizer_is_parsed_once_per_worker(spark):
    get_encoder = make_encoder_getter(spark, read_tokenizer())
    n_tasks = 8 * spark.sparkContext.defaultParallelism

    def tag_encoder(batches):
        for _ in batches:
            encoder_id = vars(get_encoder()).setdefault("mark", uuid.uuid4().hex)
            yield pa.record_batch({"worker": [os.getpid()], "mark": [encoder_id]})

    worker_encoders = set(
        collect_rows(
            spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
                tag_encoder, "worker bigint, mark string"
            )
        )
    )
    assert len(worker_encoders) == len(dict(worker_encoders)) < n_tasks


def test_encoders_with_different_settings_are_not_shared(spark):
    get_default_encoder, get_literal_encoder = (
        make_encoder_getter(spark, read_tokenizer(), as_text)
        for as_text in (False, True)
    )
    assert get_default_encoder() is get_default_encoder()
    assert (
        get_literal_encoder().tokenizer.encode_special_tokens
        and not get_default_encoder().tokenizer.encode_special_tokens
    )
