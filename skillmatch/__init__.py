"""skillmatch: matching student profiles to opportunities with Spark.

* ``sources`` - tables, the profile CSV, the profile topic, the profile store, uploads;
* ``functions`` - column expressions for text, numbers and hashing;
* ``operators`` - DataFrame-to-DataFrame steps: typing, messages, upserts, requests,
  text inference, tokens, similarity joins, ranking and responses;
* ``plans`` - the composed jobs and the named queries;
* ``streaming`` - Structured Streaming jobs for ingesting profiles and answering requests.
"""
