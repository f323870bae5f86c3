"""General-purpose preprocessing stages for an MLlib ``Pipeline``.

Each stage takes its columns and settings as parameters. It can be fitted and applied on its own, or
combined with built-in MLlib stages, custom stages and a classifier. A fitted pipeline is saved and
loaded as a ``PipelineModel`` and no longer depends on its training data::

    model = Pipeline(stages=[
        MedianFiller(inputCols=["pages"]),
        Standardizer(inputCols=["pages"]),
        CategoryEncoder(inputCols=["language"], outputCol="flags"),
        InputAssembler(inputCols=["pages", "flags"], outputCol="features"),
        LogisticRegression(),
    ]).fit(train_df)
    input_names(model).show()
"""

from shelfspark.ml.stages.assembly import (
    InputAssembler,
    InputAssemblerModel,
    input_names,
)
from shelfspark.ml.stages.categories import (
    CategoryEncoder,
    CategoryEncoderModel,
    RareCategoryGrouper,
    RareCategoryGrouperModel,
)
from shelfspark.ml.stages.items import TopItemsEncoder, TopItemsEncoderModel
from shelfspark.ml.stages.numbers import (
    MedianFiller,
    MedianFillerModel,
    Standardizer,
    StandardizerModel,
)

__all__ = [
    "CategoryEncoder",
    "CategoryEncoderModel",
    "InputAssembler",
    "InputAssemblerModel",
    "MedianFiller",
    "MedianFillerModel",
    "RareCategoryGrouper",
    "RareCategoryGrouperModel",
    "Standardizer",
    "StandardizerModel",
    "TopItemsEncoder",
    "TopItemsEncoderModel",
    "input_names",
]
