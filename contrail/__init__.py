"""contrail: review analytics on Spark.

Multilingual airline reviews arrive as JSON messages on topics. contrail decodes them,
cleans the text, translates it to English through a translation memory and a pluggable
backend, scores polarity and subjectivity against a lexicon with valence shifters, labels
each review, and serves the results for lookups, statistics, exports and streams.

Every operator is a plain ``Column`` or ``DataFrame`` function; jobs take their paths,
lexicons and glossaries as arguments and never create a session themselves.
"""

__version__ = "0.1.0"
