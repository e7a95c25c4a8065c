"""Preparing text corpora for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames:

* ``html_text``      main text of web pages, by a recurrent block labeller
* ``bpe``            byte-pair encoding and decoding of whole texts
* ``simhash``        near-duplicate groups by fingerprint distance
* ``toxicity``       convolutional toxicity classifier
* ``line_quality``   content and boilerplate lines, by a conditional random field
* ``licences``       licence statements recognised sentence by sentence
* ``warc``           a data source for WARC archives
* ``contamination``  passages shared with benchmark items
* ``quality``        additive quality model over text statistics
* ``language``       language identification by nearest centroid
* ``runs``           stretches that repeat the same words over and over
* ``merkle``         a manifest whose root digest stands for all rows
* ``personal_data``  e-mail and IP addresses, card and phone numbers

``jobs`` holds the named queries over a folder of tables.
"""
