"""Whole-lake jobs: rebuilding from raw logs, compaction, and runs that are repeated after a stop."""

from __future__ import annotations

import os
import tempfile

from tapeflow.plans import streams

from conftest import rows_of


def test_streams_go_on_in_the_folder_they_are_given(spark, sf_small):
    root = tempfile.mkdtemp(prefix="again-")
    for job in (streams.tick_capture, streams.feed_to_quote_pressure, streams.streaming_tick_ingest):
        first = rows_of(job(spark, sf_small, root=f"{root}/{job.__name__}"))
        assert first and rows_of(job(spark, sf_small, root=f"{root}/{job.__name__}")) == first
