import os
from pathlib import Path

import pytest

from mergewright.llm.html_extraction import PRIOR_WEIGHTS, fit_block_classifier
from mergewright.llm.jobs import read_corpus


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_path(request, tokenizer_dir) -> Path:
    return tokenizer_dir / request.param


@pytest.fixture(scope="session", params=["prior", "fitted"])
def weights(request, spark, data_root):
    """Return the block classifier's prior weights or weights fitted on the sample pages."""
    if request.param == "prior":
        return list(PRIOR_WEIGHTS.values())
    return fit_block_classifier(read_corpus(spark, data_root / "sf0.01", "pages"))
