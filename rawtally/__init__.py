"""rawtally: analyses of landed delimited and text lines on Spark.

Subpackages:

* `rawtally.functions` - column expressions (trimming, integer checks,
  field splitting, packed lists, tokenisation);
* `rawtally.sources` - landing readers, dataset parsers and report sink;
* `rawtally.operators` - reusable steps (ranking, latest version, as-of
  carry, connected components);
* `rawtally.plans` - the analyses, as DataFrame -> DataFrame functions;
* `rawtally.streaming` - the same analyses kept current over arriving files;
* `rawtally.queries` - table-level jobs over a folder of landing tables.
"""

__version__ = "0.1.0"
