"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. ``queries`` applies each
operator to a directory of tables.
"""

from edgeloom.llm.collocations import mine_collocations
from edgeloom.llm.decontamination import drop_contaminated, find_benchmark_passages
from edgeloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from edgeloom.llm.line_dedup import dedup_lines
from edgeloom.llm.mixing import (
    cut_partial_copies,
    measure_texts,
    mix_sources,
    repeat_for_mix,
)
from edgeloom.llm.neighbours import nearest_neighbours
from edgeloom.llm.packing import pack_harmonic
from edgeloom.llm.sharding import assign_shards, write_shards
from edgeloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from edgeloom.llm.token_matrices import pack_best_fit, read_matrices, write_matrices
from edgeloom.llm.tokens import Tokenizer
from edgeloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from edgeloom.llm.url_filter import Rule, judge_urls
from edgeloom.llm.whitening import (
    apply_whitening,
    read_whitening,
    whiten,
    write_whitening,
)

__all__ = [
    "Rule",
    "Tokenizer",
    "apply_whitening",
    "assign_shards",
    "cut_partial_copies",
    "dedup_lines",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_toxic",
    "find_benchmark_passages",
    "judge_urls",
    "length_histogram",
    "length_quantiles",
    "measure_texts",
    "mine_collocations",
    "mix_sources",
    "near_duplicate_groups",
    "nearest_neighbours",
    "pack_best_fit",
    "pack_harmonic",
    "read_matrices",
    "read_whitening",
    "repeat_for_mix",
    "score_toxicity",
    "train_toxicity",
    "truncated_totals",
    "whiten",
    "write_matrices",
    "write_shards",
    "write_whitening",
]
