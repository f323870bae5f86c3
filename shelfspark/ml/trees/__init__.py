"""Tree ensembles for large training sets, built from histograms aggregated across Spark tasks.

MLlib stores four bytes per feature per row, including zeros, and scans them all at each level of
each tree. Here several features are bundled into one byte, and growing a level shuffles no rows.
Thresholds and split criteria match MLlib's, and the result is an MLlib model.

Histograms hold integers, so the trees do not depend on the number of training tasks.
"""
