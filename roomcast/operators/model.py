"""Boosted-tree cancellation models: configuration, the fitted pipeline,
training, scoring and a versioned model registry.

The fitted pipeline uses only stock MLlib stages, so it saves and loads without
custom code and scores batch and streaming frames alike:

1. ``SQLTransformer``: training means and deviations compiled into literal
   expressions (missing values become 0, the training mean), a missing-value
   slot for categories whose training rows hold nulls;
2. ``StringIndexerModel`` built from the learned vocabularies (unseen values go
   to an extra index that the encoder drops, so they give all-zero slots);
3. ``OneHotEncoder``; 4. ``VectorAssembler``; 5. ``GBTClassifier``.

The trees read every slot of every row, so their time grows with the width.  No row
sets two slots of one column; slots that very few rows set are therefore bundled:
they share one categorical input, each as a category of its own that splits can tell apart.

Rounds of boosting in which nothing can change any more are not run: see ``fit_rounds``.

Only statistics, vocabularies and trees ever reach the driver.
"""

from __future__ import annotations

import hashlib
import json
import math
import threading
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roomcast.functions.columns import label_flag, stay_length
from roomcast.operators.preprocess import ScalerStats, fit_preprocessing, unpivot_categories
from roomcast.session import ensure_checkpoint_dir
from roomcast.sources.schemas import KEY, TARGET

@dataclass(frozen=True)
class ModelConfig:
    """Column roles and boosting parameters of one model configuration."""

    name: str
    num_features: tuple[str, ...]
    cat_features: tuple[str, ...]
    fe_features: tuple[str, ...] = ()
    target: str = TARGET
    eta: float = 0.3
    n_estimators: int = 500
    max_depth: int = 6
    test_size: float = 0.2
    seed: int = 42
    max_bins: int = 256              # split points tried per continuous input
    min_gain: float = 0.003          # least drop of the squared error by a split; chosen on held-back training rows
    cache_node_ids: bool = False     # pays off for deep trees walked by very many rows

    @property
    def numeric_inputs(self) -> list[str]:
        return list(self.num_features) + list(self.fe_features)

    def params(self) -> dict:
        return {"eta": self.eta, "n_estimators": self.n_estimators, "max_depth": self.max_depth, "seed": self.seed}


def read_model_configs(configs: DataFrame) -> dict[str, ModelConfig]:
    """Model configurations from the small, fixed configuration table."""
    out = {}
    for r in configs.collect():
        out[r["config_name"]] = ModelConfig(
            name=r["config_name"],
            num_features=tuple(r["num_features"] or ()),
            cat_features=tuple(r["cat_features"] or ()),
            fe_features=tuple(r["fe_features"] or ()),
            target=r["target"] or TARGET,
            eta=float(r["eta"]),
            n_estimators=int(r["n_estimators"]),
            max_depth=int(r["max_depth"]),
            test_size=float(r["test_size"]),
            seed=int(r["seed"]),
        )
    return out


# Engineered inputs the library knows how to derive from raw columns.
ENGINEERED: dict[str, Callable[[], Column]] = {"no_of_nights": stay_length}


def add_engineered(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    missing = [n for n in names if n not in df.columns]
    unknown = [n for n in missing if n not in ENGINEERED]
    if unknown:
        raise ValueError(f"no derivation for engineered inputs {unknown}")
    return df.withColumns({n: ENGINEERED[n]() for n in missing}) if missing else df


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _dbl(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def category_token(value: str) -> str:
    """The indexer's token for a category value (matches ``concat('v', sha2(value, 256))`` in SQL)."""
    return "v" + hashlib.sha256(value.encode("utf-8")).hexdigest()


def preprocessing_sql(config: ModelConfig, vocab: dict[str, list[str | None]], stats: ScalerStats) -> str:
    """The fitted scaler and missing-value slots as one SELECT over ``__THIS__``."""
    exprs = []
    for c in config.numeric_inputs:
        mean, div = stats.mean.get(c), stats.divisor(c)
        if mean is None or div is None:
            exprs.append(f"0.0D AS {_q('__s_' + c)}")
        else:
            x = f"nanvl(TRY_CAST({_q(c)} AS DOUBLE), CAST(NULL AS DOUBLE))"
            exprs.append(f"coalesce(({x} - {_dbl(mean)}) / {_dbl(div)}, 0.0D) AS {_q('__s_' + c)}")
    for c in config.cat_features:
        # Categories are indexed by a digest of their UTF-8 text: short however long the text,
        # and always a valid attribute name for the encoder's metadata.
        exprs.append(f"concat('v', sha2(CAST({_q(c)} AS STRING), 256)) AS {_q('__c_' + c)}")
        if None in vocab[c]:
            exprs.append(f"CASE WHEN {_q(c)} IS NULL THEN 1.0D ELSE 0.0D END AS {_q('__n_' + c)}")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def rare_values(data: DataFrame, config: ModelConfig, n_rows: int) -> dict[str, list[str]]:
    """Per category column the values to bundle, in code-point order: those too few to fill one of ``max_bins`` bins.

    Up to ``max_bins ** 2`` rows nothing is bundled, since width costs little there.
    """
    rare: dict[str, list[str]] = {c: [] for c in config.cat_features}
    if n_rows > config.max_bins ** 2 and rare:
        counts = unpivot_categories(data, list(rare)).where("category IS NOT NULL").groupBy("column_name", "category").count()
        for r in counts.where(F.col("count") < n_rows / config.max_bins).collect():
            rare[r["column_name"]].append(r["category"])
    return {c: sorted(values) for c, values in rare.items()}


def build_pipeline(config: ModelConfig, vocab: dict[str, list[str | None]], stats: ScalerStats,
                   rare: dict[str, list[str]] | None = None) -> Pipeline:
    cats = list(config.cat_features)
    rare = {c: values for c, values in (rare or {}).items() if values}
    stages = [SQLTransformer(statement=preprocessing_sql(config, vocab, stats))]
    assembled: list[str] = []
    if cats:
        # One indexer per column: vocabularies differ in length.
        for c in cats:
            bundled = set(rare.get(c, ()))
            labels = [category_token(v) for v in vocab[c] if v is not None and v not in bundled]
            stages.append(
                StringIndexerModel.from_labels(labels, inputCol=f"__c_{c}", outputCol=f"__i_{c}", handleInvalid="keep")
            )
        stages.append(
            OneHotEncoder(inputCols=[f"__i_{c}" for c in cats], outputCols=[f"__o_{c}" for c in cats], dropLast=True)
        )
        size = config.max_bins - 1    # one category is left for all other values
        bundles = {c: [values[i:i + size] for i in range(0, len(values), size)] for c, values in rare.items()}
        for c, groups in bundles.items():
            for i, values in enumerate(groups):
                stages.append(StringIndexerModel.from_labels(
                    [category_token(v) for v in values], inputCol=f"__c_{c}", outputCol=f"__b{i}_{c}", handleInvalid="keep"))
        for c in cats:
            assembled.append(f"__o_{c}")
            if None in vocab[c]:
                assembled.append(f"__n_{c}")
            assembled += [f"__b{i}_{c}" for i in range(len(bundles.get(c, ())))]
    assembled += [f"__s_{c}" for c in config.numeric_inputs]
    stages.append(VectorAssembler(inputCols=assembled, outputCol="features"))
    stages.append(
        GBTClassifier(
            featuresCol="features",
            labelCol="label",
            maxIter=config.n_estimators,
            maxDepth=config.max_depth,
            stepSize=config.eta,
            seed=config.seed,
            maxBins=config.max_bins,
            minInfoGain=config.min_gain,
            cacheNodeIds=config.cache_node_ids,
            checkpointInterval=10,
        )
    )
    return Pipeline(stages=stages)


def training_input(df: DataFrame, config: ModelConfig) -> DataFrame:
    """Key, model inputs and the 0/1 ``label`` (as double) of labelled rows."""
    df = add_engineered(df, config.fe_features)
    cols = [KEY] + list(config.cat_features) + config.numeric_inputs
    return df.select(*cols, label_flag(config.target).cast("double").alias("label"))


def data_fingerprint(df: DataFrame) -> tuple[int, str]:
    """Row count and an order-independent hash of the rows (one aggregation pass)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(
        *[x for c in df.columns for x in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), str(row["h"])


def fit_classifier(train: DataFrame, config: ModelConfig) -> tuple[PipelineModel, dict]:
    """Fit vocabularies and scaler on ``train`` only, then the boosted trees."""
    data = training_input(train, config).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(data, config, data.count())
    finally:
        data.unpersist()


SETTLED = 1e-9    # a single leaf below this leaves the residuals as they are


def fit_rounds(trees: GBTClassifier, rows: DataFrame) -> GBTClassificationModel:
    """The model that ``trees.fit(rows)`` gives, without passes over the rows in rounds whose tree is known.

    When no split gains enough, a round's tree is a single leaf, the mean residual.  It moves all predictions by the same
    amount and brings the next mean closer to 0.  Once it is 0, every further round meets the same residuals and finds the
    same leaf.  The first rounds are therefore fitted alone, as many as a mean needs to fade at this learning rate;
    if they end in such a leaf it is repeated, and if trees still grow all rounds are fitted.
    """
    rounds, rate = trees.getMaxIter(), trees.getStepSize()
    first = math.ceil(math.log(SETTLED) / math.log(1 - rate)) if rate < 1 else 1
    if 4 * first > rounds:    # too little to save
        return trees.fit(rows)
    model = trees.copy({trees.maxIter: first}).fit(rows)
    last = model.trees[-1]
    if last.depth > 0 or abs(last._call_java("rootNode").prediction()) > SETTLED:
        return trees.fit(rows)
    gateway, fitted = rows.sparkSession.sparkContext._gateway, model._java_obj
    classes = gateway.jvm.org.apache.spark.ml
    grown, weights = list(fitted.trees()), list(fitted.treeWeights())
    all_trees = gateway.new_array(classes.regression.DecisionTreeRegressionModel, rounds)
    all_weights = gateway.new_array(gateway.jvm.double, rounds)
    for i in range(rounds):
        all_trees[i], all_weights[i] = grown[min(i, first - 1)], weights[min(i, first - 1)]
    whole = GBTClassificationModel(classes.classification.GBTClassificationModel(
        fitted.uid(), all_trees, all_weights, fitted.numFeatures(), fitted.numClasses()))
    return model._copyValues(whole, {whole.maxIter: rounds})


def _fit(data: DataFrame, config: ModelConfig, n_rows: int) -> tuple[PipelineModel, dict]:
    """Fit on prepared training rows, which are read several times."""
    ensure_checkpoint_dir(data.sparkSession)
    vocab, stats = fit_preprocessing(data, list(config.cat_features), config.numeric_inputs)
    pipeline = build_pipeline(config, vocab, stats, rare_values(data, config, n_rows))
    *encoding, trees = pipeline.getStages()
    encoder = Pipeline(stages=encoding).fit(data)
    shares = data.repartition(data.sparkSession.sparkContext.defaultParallelism)    # every core takes a share
    encoded = encoder.transform(shares).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = PipelineModel(stages=[*encoder.stages, fit_rounds(trees, encoded)])
    finally:
        encoded.unpersist()
    info = {
        "vocabulary": {c: vocab[c] for c in config.cat_features},
        "scaler": {c: [stats.n.get(c), stats.mean.get(c), stats.std.get(c)] for c in config.numeric_inputs},
        "train_rows": n_rows,
    }
    return model, info


def predicted_class(model: PipelineModel, df: DataFrame, out: str = "predicted_booking_status") -> DataFrame:
    """Input columns plus the 0/1 class at probability 0.5, as int."""
    scored = model.transform(df)
    return scored.select(*df.columns, F.col("prediction").cast("int").alias(out))


# ---------------------------------------------------------------- registry
@dataclass
class RegisteredModel:
    name: str
    version: int
    path: str
    meta: dict = field(default_factory=dict)
    model: PipelineModel | None = None


class ModelRegistry:
    """Numbered model versions under one folder: ``<root>/<name>/<version>/model``.

    An index table (one JSON row per version, appended) records parameters, metrics,
    input signature, dataset version and a fingerprint of the training rows, so a job
    can find a version fitted on the same rows with the same parameters and load it
    instead of fitting again.
    """

    _lock = threading.RLock()
    _loaded: dict[str, PipelineModel] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.index_path = self.root + "/_index"

    def _index(self) -> list[dict]:
        try:
            rows = self.spark.read.text(self.index_path).collect()
        except AnalysisException:
            return []
        return [json.loads(r[0]) for r in rows]

    def versions(self, name: str) -> list[dict]:
        return sorted((m for m in self._index() if m["name"] == name), key=lambda m: m["version"])

    def find(self, name: str, fingerprint: str) -> dict | None:
        matches = [m for m in self.versions(name) if m.get("fingerprint") == fingerprint]
        return matches[-1] if matches else None

    def register(self, name: str, model: PipelineModel, meta: dict, path: str | None = None) -> RegisteredModel:
        """Save a model as the next version of ``name``; with ``path`` the version refers to files saved there before."""
        with self._lock:
            existing = self.versions(name)
            version = (existing[-1]["version"] + 1) if existing else 1
            if path is None:
                path = f"{self.root}/{name}/{version}/model"
                model.write().overwrite().save(path)
            record = dict(meta, name=name, version=version, path=path,
                          registered_at=datetime.now(timezone.utc).isoformat())
            self.spark.createDataFrame([(json.dumps(record, sort_keys=True, default=str),)], "value string") \
                .coalesce(1).write.mode("append").text(self.index_path)
            self._loaded[path] = model
            return RegisteredModel(name, version, path, record, model)

    def load(self, name: str, version: int, from_storage: bool = False) -> RegisteredModel:
        """Load a version; ``from_storage`` always reads the saved files, never a model in memory."""
        metas = [m for m in self.versions(name) if m["version"] == version]
        if not metas:
            raise KeyError(f"model {name} has no version {version}")
        meta = metas[0]
        with self._lock:
            model = None if from_storage else self._loaded.get(meta["path"])
            if model is None:
                model = PipelineModel.load(meta["path"])
                if not from_storage:
                    self._loaded[meta["path"]] = model
        return RegisteredModel(name, version, meta["path"], meta, model)

    def latest(self, name: str) -> RegisteredModel:
        versions = self.versions(name)
        if not versions:
            raise KeyError(f"model {name} is not registered")
        return self.load(name, versions[-1]["version"])


def model_fingerprint(config: ModelConfig, n_rows: int, row_hash: str, extra: dict | None = None) -> str:
    payload = json.dumps(
        {"config": asdict(config), "rows": n_rows, "hash": row_hash, "extra": extra or {}}, sort_keys=True
    )
    return hashlib.sha1(payload.encode()).hexdigest()


_fit_locks: dict[str, threading.Lock] = {}
_fit_locks_guard = threading.Lock()


def ensure_model(registry: ModelRegistry, name: str, train: DataFrame, config: ModelConfig,
                 meta: dict | None = None, extra: dict | None = None) -> RegisteredModel:
    """The registered version of ``name`` fitted on exactly ``train`` with ``config``; fit it if absent.

    ``train`` holds labelled training rows (engineered inputs already present or derivable).
    """
    data = training_input(train, config).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows, row_hash = data_fingerprint(data)
        fp = model_fingerprint(config, n_rows, row_hash, extra)
        with _fit_locks_guard:
            lock = _fit_locks.setdefault(fp, threading.Lock())
        with lock:
            found = registry.find(name, fp)
            if found is not None:
                return registry.load(name, found["version"])
            model, info = _fit(data, config, n_rows)
            record = dict(meta or {})
            record.update(
                fingerprint=fp,
                config=asdict(config),
                params=config.params(),
                model_type="GBTClassifier",
                train_rows=n_rows,
                preprocessing=info,
            )
            return registry.register(name, model, record)
    finally:
        data.unpersist()
