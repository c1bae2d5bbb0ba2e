"""Text corpus preprocessing for language model training. No other part of the library imports this package.

``licenses``  licence detection                 ``bpe``           byte-level BPE encoding and decoding
``language``  language identification           ``token_counts``  token counts per document, without encoding
``jaccard``   near-duplicate detection          ``mixing``        source mixing by target weight
``repeats``   duplicate passage detection       ``search``        exact top-k vector search
``quality``   boilerplate line detection        ``whitening``     embedding whitening (identity covariance)
``secrets``   keys, tokens and passwords        ``negatives``     hard negatives for contrastive training
``pii``       personal data (PII)

Documents have an integer ``doc_id`` and a ``text`` column; vectors have an integer ``vec_id`` and an ``embedding``.
Operators that add columns overwrite existing columns of the same name. ``queries`` applies each operator to a
directory of Parquet tables.
"""

from airskill.session import register_pickle_by_value

register_pickle_by_value(__name__)
