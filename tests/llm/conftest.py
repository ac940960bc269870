import os

import pytest
import sentencepiece

from eventlens.llm.piece_model import PieceModel
from eventlens.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def model() -> PieceModel:
    return PieceModel.load(TOKENIZER)


@pytest.fixture(scope="session")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
