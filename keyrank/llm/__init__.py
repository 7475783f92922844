"""Preparation of text corpora for training language models.

Each module holds one operator that works on any DataFrame:

* ``near_duplicates`` - MinHash candidates, sequential Bayesian pruning, exact check
* ``packing`` - documents to token sequences of fixed length by exact complements
* ``site_lines`` - boilerplate lines by their share of a site's pages
* ``decontamination`` - benchmark questions found by template, names and numbers changed or not
* ``toxicity`` - severity grades by cumulative-link ordinal regression
* ``url_filter`` - allow and block rules, and a character model for all other addresses
* ``line_quality`` - document quality from a chain model over lines
* ``warc`` - web archives in seekable Zstandard bundles
* ``neighbours`` - nearest neighbours by graph search
* ``suffix_index`` - long repeated byte passages
* ``byte_pairs`` - token ids of a byte-level BPE vocabulary, and back
* ``lexical_search`` - documents ranked by the words of a question
* ``periodic_runs`` - stretches that repeat one phrase over and over

``queries`` applies each one to the tables of a corpus.
"""
