"""Standard tokenizer and source mix settings, shared by the predefined plans and the corpus pipeline."""

from pyspark.sql import DataFrame

from tillrank.llm.mixing import MixPlan, cyclic_weights, plan_mix
from tillrank.llm.tokenizing import Encoder, resolve_tokenizer_path

VOCABULARY_FILE = "word_bpe_49k.json"
STORED_END_ID = 1
PACKED_END_ID = 0

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def build_encoder(end_id: int) -> Encoder:
    return Encoder(resolve_tokenizer_path(VOCABULARY_FILE), end_id, by_word=True)


def build_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS)
