"""Nearest-neighbour search over tables of vectors.

Questions have the columns `question_id`, `query_vector` and `num_results`. A corpus has an `embedding`,
its key columns and any payload columns to return with each hit. Hits have the columns `question_id`,
`hit_rank` and `score`, followed by the corpus's key and payload columns.
"""
