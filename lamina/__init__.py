"""lamina: Spark jobs for skin-layer segmentation data.

The package turns the data work around a segmentation project into DataFrame
operators over long tables of cases, pixels, predictions, runs and training
logs:

* ``sources``   - table loading and parsing of file listings and model paths
* ``functions`` - Column expressions shared by many operators (mask labels,
  argmax, case names, coordinate packing)
* ``operators`` - DataFrame -> DataFrame operators (labels, evaluation,
  splits, grids, normalization, components, logs, results)
* ``plans``     - experiment planning: fingerprints, target spacing, shapes,
  configuration inheritance, preprocessing
* ``streaming`` - Structured Streaming jobs over the epoch log and predictions
* ``jobs``      - entry points taking ``(spark, root)`` that read the tables
  under ``root`` and run one job with its default parameters
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
