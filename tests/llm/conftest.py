"""Fixtures that partition a small corpus as if it were a large one."""

import pytest

from paygrain.llm.blocks import BLOCK_BYTES_SETTING


@pytest.fixture
def small_blocks(as_if_large, configure):
    configure(BLOCK_BYTES_SETTING, "20000")
