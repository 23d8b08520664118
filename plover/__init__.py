"""plover: batch and streaming text, citation-graph and star-catalogue analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions built from Spark
built-ins, plus readers and writers for delimited text, SequenceFile and
catalog tables.  Sub-packages:

* ``plover.functions`` - column expressions (tokenizing, case folding, strict
  and lenient field parsing, star-name hashing);
* ``plover.sources`` - readers and writers (line tables, text files, external
  tables, SequenceFile, key/value text output, quarantine);
* ``plover.operators`` - the analytics (word counts, citation counts and
  histograms, top-k, sketches, graph ranking and components);
* ``plover.plans`` - end-to-end jobs that take input and output paths;
* ``plover.streaming`` - Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
