"""Score documents with a GRU language model trained on the same corpus."""

from reelrank.llm.language_model.scoring import score_documents
from reelrank.llm.language_model.training import (
    LanguageModel,
    ModelSettings,
    train_language_model,
)

__all__ = ["LanguageModel", "ModelSettings", "score_documents", "train_language_model"]
