"""The analyses, as jobs of ``(spark, data_dir)`` that return DataFrames.

* ``profiling``: table shape, null, missing and distinct counts, value frequencies, column selection
  by type or prefix, measures read as integers, samples, row numbers and previews.
* ``cleaning``: name keys, keyword flags, code repairs, one-hot indicators, the cleaned and prepared
  stage tables, and railroad names matched to the railroad list.
* ``mining``: imputation, decile binning and labels, baskets, frequent itemsets, association rules
  and the rules that predict a target item.
* ``geocode``: the county lookup, retired-code updates and county centre points for reports.
* ``severity``: hash-seeded splits, stratified folds, trees, forests, cross-validation, the tree as a
  node table and the four-way model comparison.
* ``weather``: z-scores, k-means with restarts, centres in original units and the silhouette.
* ``stages``: stages saved as CSV and read back unchanged.
* Modules end with the DuckDB SQL that states exactly what many of their jobs return, used by the tests.
"""
