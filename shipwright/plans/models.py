"""Feature building, age imputation and survival forests: the two recipes.

The basic recipe predicts survival from 11 predictors with fare
logged before ages are imputed. The extended recipe adds title, deck, ticket
group size, fare per person and a child flag, imputes ages from the raw fare,
and fills the unlabeled table's missing fares with its own median.

Models are ``PipelineModel`` objects made only of built-in stages: a
``SQLTransformer`` computing the numeric design columns (fitted level lists are
written into its statement), a ``Bucketizer``, a ``VectorAssembler`` and a random
forest that learns from bins, equal rows counted once. They
save and load like any MLlib model and are applied to any table without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwright.functions.encoding import binary_encode, contrast_table, ordinal_encode
from shipwright.functions.numeric import family_size, log1p_fare, per_member_share, rule_flag
from shipwright.functions.text import extract_deck, extract_title, has_cabin
from shipwright.operators.encoders import fit_levels
from shipwright.operators.folds import assign_folds
from shipwright.operators.joint_forests import Growth, binning, coded, counted, cross_validate_blocks, in_blocks, weighted
from shipwright.operators.skew import attach_group_count
from shipwright.operators.tuning import grid_candidates, selected_candidate, summarize
from shipwright.plans.fills import median_of

#: Value standing in for a missing predictor inside the feature vector; far below
#: every real value, so a tree treats it as "smallest".
MISSING = -999.0
PORTS = ["C", "Q", "S"]


@dataclass
class ForestSettings:
    """Tuning and forest sizes. Folds, seed and grid lengths follow the recipes;
    the forests' sizes are this library's choices (see the README).

    ``min_node_rows``: the fewest training rows on either side of a split; ``bins``: the most intervals that
    a number is cut into; ``row_share``: the share of rows drawn for each tree. Smaller shares and fewer bins
    make large tables cheaper to learn from.
    """
    seed: int = 666
    folds: int = 10
    num_trees: int = 20
    max_depth: int = 6
    min_node_rows: int = 1
    bins: int = 32
    row_share: float = 1.0
    age_grid_length: int = 3
    basic_grid_length: int = 5
    extended_grid_length: int = 10

    def growth(self) -> Growth:
        return Growth(self.folds, self.num_trees, self.max_depth, self.seed, self.min_node_rows, self.bins, self.row_share)

    def fit(self, estimator, rows: DataFrame, candidate: int, **columns: str):
        """An MLlib forest that tries ``candidate`` features at each split, fitted on ``weighted`` rows."""
        least = 0.0
        if self.min_node_rows > 1:  # by weight: one of these rows stands for several
            least = min(self.min_node_rows / rows.agg(F.sum("__weight")).first()[0], 0.49)
        held = rows.is_cached
        rows.persist()  # a fit reads them several times
        vectors = rows.withColumn("__features", array_to_vector(F.col("codes").cast("array<double>")))
        forest = estimator(featuresCol="__features", labelCol="__label", weightCol="__weight", numTrees=self.num_trees, maxDepth=self.max_depth,
                         maxBins=max(self.bins, 2), minWeightFractionPerNode=least, subsamplingRate=self.row_share,
                         featureSubsetStrategy=str(candidate), seed=self.seed, **columns).fit(vectors)
        if not held:
            rows.unpersist()
        return forest


# ---------------------------------------------------------------- SQL helpers

def _lit(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pclass_contrasts(col: str = "Pclass") -> list[tuple[str, str]]:
    t = contrast_table(3)
    out = []
    for d, name in enumerate(["Pclass_L", "Pclass_Q"]):
        out.append((name, f"CASE {col} WHEN 1 THEN {t[0][d]!r} WHEN 2 THEN {t[1][d]!r} "
                          f"WHEN 3 THEN {t[2][d]!r} END"))
    return out


def age_predictors() -> list[tuple[str, str]]:
    """Age-model design from raw passenger columns (width 9)."""
    return _pclass_contrasts() + [
        ("Sex1", "CAST(CAST(Sex = 'male' AS INT) AS DOUBLE)"),
        ("SibSp", "CAST(SibSp AS DOUBLE)"),
        ("Parch", "CAST(Parch AS DOUBLE)"),
        ("Fare", "CASE WHEN isnan(Fare) THEN NULL ELSE CAST(Fare AS DOUBLE) END"),
    ] + [(f"Embarked{p}1", f"CAST(coalesce(CAST(Embarked = '{p}' AS INT), 0) AS DOUBLE)") for p in PORTS]


def basic_design() -> list[tuple[str, str]]:
    """Design columns of the basic feature rows (width 12)."""
    return _pclass_contrasts() + [
        ("Sex1", "CAST(Sex AS DOUBLE)"), ("Age", "CAST(Age AS DOUBLE)"),
        ("SibSp", "CAST(SibSp AS DOUBLE)"), ("Parch", "CAST(Parch AS DOUBLE)"),
        ("Fare", "CAST(Fare AS DOUBLE)"),
    ] + [(f"Embarked{p}1", f"CAST(Embarked{p} AS DOUBLE)") for p in PORTS] + [
        ("HasCabin1", "CAST(HasCabin AS DOUBLE)"), ("FamilySize", "CAST(FamilySize AS DOUBLE)")]


def extended_design(titles: list[str], decks: list[str]) -> list[tuple[str, str]]:
    """Design columns of the extended feature rows: numbers kept, Pclass as two
    polynomial contrasts, 0/1 flags as one indicator each, Title and Deck as one
    indicator per fitted level minus the first (width 15 + (t-1) + (d-1))."""
    cols = _pclass_contrasts() + [
        ("Sex1", "CAST(Sex AS DOUBLE)"), ("Age", "CAST(Age AS DOUBLE)"),
        ("SibSp", "CAST(SibSp AS DOUBLE)"), ("Parch", "CAST(Parch AS DOUBLE)"),
        ("Fare", "CAST(Fare AS DOUBLE)"),
    ] + [(f"Embarked{p}1", f"CAST(Embarked{p} AS DOUBLE)") for p in PORTS] + [
        ("HasCabin1", "CAST(HasCabin AS DOUBLE)"), ("FamilySize", "CAST(FamilySize AS DOUBLE)")]
    cols += [(f"Title{lv}", f"CASE WHEN Title = {_lit(lv)} THEN 1.0 ELSE 0.0 END") for lv in titles[1:]]
    cols += [(f"Deck{lv}", f"CASE WHEN Deck = {_lit(lv)} THEN 1.0 ELSE 0.0 END") for lv in decks[1:]]
    cols += [("GroupSize", "CAST(GroupSize AS DOUBLE)"), ("FarePerPerson", "CAST(FarePerPerson AS DOUBLE)"),
             ("ChildInFamily1", "CAST(ChildInFamily AS DOUBLE)")]
    return cols


def design_statement(design: list[tuple[str, str]], prefix: str, required_when: str | None = None) -> str:
    """SELECT adding ``prefix{i}`` double columns; a missing value becomes MISSING,
    or, where ``required_when`` holds, fails the query naming the column."""
    parts = []
    for i, (name, sql) in enumerate(design):
        expr = f"coalesce({sql}, {MISSING!r})"
        if required_when:
            msg = _lit(f"missing predictor {name} in a row that needs a prediction")
            expr = f"CASE WHEN ({required_when}) AND ({sql}) IS NULL THEN raise_error({msg}) ELSE {expr} END"
        parts.append(f"CAST({expr} AS DOUBLE) AS {prefix}{i}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


AGE_MISSING = "Age IS NULL OR isnan(Age)"


# ---------------------------------------------------------------- training rows

def training_rows(data: DataFrame, names: list[str], settings: ForestSettings, strata: str | None = None) -> tuple[Bucketizer, list[int], DataFrame]:
    """The stage that bins the design columns ``names``, their numbers of bins, and the rows counted by bins, label and fold.

    ``data`` has PassengerId, __label and ``names``. Only codes of a byte per column are dealt into folds, and
    all that is learnt later comes from the counts, so wide rows are never moved or held.
    """
    bins, widths = binning(data, names, "PassengerId", settings.bins)
    folded = assign_folds(coded(data, bins, "PassengerId", "__label"), "PassengerId", settings.folds, settings.seed, strata=strata)
    return bins, widths, counted(folded, "__label", "fold", settings.folds)


# ---------------------------------------------------------------- age imputation

@dataclass
class AgeImputer:
    """A fitted age forest and its cross-validation report."""
    model: PipelineModel
    report: DataFrame
    candidate: int

    def fill(self, df: DataFrame) -> DataFrame:
        """Known ages unchanged; unknown (NULL/NaN) ages predicted. Adds ``Imputed``."""
        out = self.model.transform(df)
        miss = F.col("Age").isNull() | F.isnan("Age")
        cols = [F.when(miss, F.col("__age_pred")).otherwise(F.col("Age")).alias("Age") if c == "Age" else F.col(c)
                for c in df.columns]
        return out.select(*cols, miss.alias("Imputed"))

    def save(self, path: str) -> None:
        self.model.write().save(path)


def fit_age_imputer(train: DataFrame, settings: ForestSettings, strict: bool = True) -> AgeImputer:
    """Tune and fit the age forest on labeled rows of known age.

    ``train`` holds raw passenger columns, with ``Fare`` in the scale the recipe
    uses. Rows of known age lacking a predictor cannot teach the model and are
    left out of fitting. ``strict``: a row needing a prediction while missing a
    predictor fails the job, naming the column; otherwise the predictor is
    replaced by MISSING and the row is still scored.
    """
    design = age_predictors()
    names = [f"__a{i}" for i in range(len(design))]
    fit_stmt = design_statement(design, "__a")
    apply_stmt = design_statement(design, "__a", AGE_MISSING if strict else None)
    known = train.filter(~(F.col("Age").isNull() | F.isnan("Age")))
    complete = F.lit(True)
    for _, sql in design:
        complete = complete & F.expr(sql).isNotNull()
    known = known.filter(complete)
    data = SQLTransformer(statement=fit_stmt).transform(known).select("PassengerId", F.col("Age").alias("__label"), *names)
    bins, widths, counts = training_rows(data, names, settings)
    candidates = grid_candidates(len(design), settings.age_grid_length)
    rows = cross_validate_blocks(in_blocks(counts), widths, candidates, settings.growth(), False, counts.agg(F.avg("label")).first()[0] or 0.0)
    report = summarize(train.sparkSession, rows, ["rmse", "mae", "r2"], "rmse", "rmse", higher_is_better=False)
    report = report.select("candidate", "rmse", "mae", "r2", "rmse_sd", "selected")
    chosen = selected_candidate(report)
    forest = settings.fit(RandomForestRegressor, weighted(counts), chosen, predictionCol="__age_pred")
    asm = VectorAssembler(inputCols=bins.getOutputCols(), outputCol="__features")
    model = PipelineModel(stages=[SQLTransformer(statement=apply_stmt), bins, asm, forest])
    return AgeImputer(model, report, chosen)


def load_age_imputer(path: str) -> AgeImputer:
    model = PipelineModel.load(path)
    return AgeImputer(model, None, -1)


# ---------------------------------------------------------------- feature rows

def _common_columns(df: DataFrame) -> dict:
    return {
        "Pclass": ordinal_encode("Pclass", [1, 2, 3]).alias("Pclass"),
        "Sex": binary_encode("Sex", "male").alias("Sex"),
        **{f"Embarked{p}": F.coalesce((F.col("Embarked") == F.lit(p)).cast("int"), F.lit(0)).alias(f"Embarked{p}")
           for p in PORTS},
        "HasCabin": has_cabin("Cabin").alias("HasCabin"),
        "FamilySize": family_size("SibSp", "Parch").alias("FamilySize"),
    }


BASIC_COLUMNS = ["PassengerId", "Split", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare",
                 "EmbarkedC", "EmbarkedQ", "EmbarkedS", "HasCabin", "FamilySize"]
EXTENDED_COLUMNS = BASIC_COLUMNS + ["Title", "Deck", "GroupSize", "FarePerPerson", "ChildInFamily"]


def _with_label(df: DataFrame, split: str) -> DataFrame:
    if "Survived" not in df.columns:
        df = df.withColumn("Survived", F.lit(None).cast("int"))
    return df.withColumn("Split", F.lit(split))


def with_raw_fare(df: DataFrame, split: str) -> DataFrame:
    """A passenger table ready for ``extended_rows``: labeled or not, with NaN fares missing."""
    return _with_label(df, split).withColumn("Fare", F.when(~F.isnan("Fare"), F.col("Fare")))


def with_logged_fare(df: DataFrame, split: str) -> DataFrame:
    """A passenger table ready for ``basic_rows``."""
    return with_raw_fare(df, split).withColumn("Fare", log1p_fare("Fare"))


@dataclass
class Features:
    train: DataFrame
    test: DataFrame
    age: AgeImputer
    extra: dict = field(default_factory=dict)


def basic_features(train: DataFrame, test: DataFrame, settings: ForestSettings,
                   age: AgeImputer | None = None, strict_age: bool = False) -> Features:
    """The basic recipe's 11 predictors for both tables.

    Fare is logged first; ages are imputed from the logged fare by a forest fitted
    on the labeled table; then a missing unlabeled fare takes the median of that
    table's logged known fares. A missing labeled fare stays missing.
    """
    tr, te = with_logged_fare(train, "train"), with_logged_fare(test, "test")
    if age is None:
        age = fit_age_imputer(tr, settings, strict=strict_age)
    med = median_of(te, "Fare")
    return Features(basic_rows(tr, age, None), basic_rows(te, age, med), age)


def basic_rows(df: DataFrame, age: AgeImputer, fare_fill: float | None) -> DataFrame:
    """Shape one table (``Fare`` already logged) into basic feature rows: ages
    filled by ``age``, missing fares by ``fare_fill`` when given. Every output row
    depends on its own input row only, so this also serves streams."""
    df = age.fill(df)
    if fare_fill is not None:
        df = df.withColumn("Fare", F.coalesce(F.col("Fare"), F.lit(fare_fill).cast("double")))
    common = _common_columns(df)
    return df.select("PassengerId", "Split", "Survived", common["Pclass"], common["Sex"], "Age",
                     "SibSp", "Parch", "Fare", common["EmbarkedC"], common["EmbarkedQ"],
                     common["EmbarkedS"], common["HasCabin"], common["FamilySize"])


def extended_features(train: DataFrame, test: DataFrame, settings: ForestSettings,
                      age: AgeImputer | None = None, strict_age: bool = False,
                      impute_age: bool = True) -> Features:
    """The extended recipe's 16 predictors for both tables.

    Ages are imputed from the raw fare. The unlabeled table's missing fares take
    its own raw median; fares and fares per person are then logged. Group sizes
    are counted within each table (hot tickets handled by a broadcast split).
    With ``impute_age`` off, Age stays as given and the child flag may be NULL.
    """
    tr, te = with_raw_fare(train, "train"), with_raw_fare(test, "test")
    if impute_age and age is None:
        age = fit_age_imputer(tr, settings, strict=strict_age)
    filler = age if impute_age else None
    return Features(extended_rows(tr, filler, None), extended_rows(te, filler, median_of(te, "Fare")), age)


def extended_rows(df: DataFrame, age: AgeImputer | None, fare_fill: float | None) -> DataFrame:
    """Shape one table (from ``with_raw_fare``) into extended feature rows: ages filled by
    ``age`` and missing fares by ``fare_fill`` when given. What names and cabins tell is taken first, so the join moves no long texts."""
    texts = [extract_title("Name").alias("Title"), extract_deck("Cabin").alias("Deck"), has_cabin("Cabin").alias("HasCabin")]
    df = df.select(*[c for c in df.columns if c not in ("Name", "Cabin")], *texts)
    df = attach_group_count(df, ["Ticket"], "GroupSize")
    if age is not None:
        df = age.fill(df)
    if fare_fill is not None:
        df = df.withColumn("Fare", F.coalesce(F.col("Fare"), F.lit(fare_fill).cast("double")))
    common = _common_columns(df)
    fam = family_size("SibSp", "Parch")
    return df.select(
        "PassengerId", "Split", "Survived", common["Pclass"], common["Sex"], "Age", "SibSp", "Parch",
        log1p_fare("Fare").alias("Fare"), common["EmbarkedC"], common["EmbarkedQ"], common["EmbarkedS"],
        "HasCabin", common["FamilySize"], "Title", "Deck", F.col("GroupSize").cast("int").alias("GroupSize"),
        log1p_fare(per_member_share("Fare", "GroupSize")).alias("FarePerPerson"),
        rule_flag((F.col("Age") < F.lit(15)) & (fam > F.lit(1))).alias("ChildInFamily"))


# ---------------------------------------------------------------- survival forest

@dataclass
class SurvivalModel:
    model: PipelineModel
    report: DataFrame
    candidate: int
    feature_names: list
    #: What the forest has learnt from, unless the model was loaded.
    rows: DataFrame | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df).select("PassengerId", F.col("__pred").cast("int").alias("Survived"))


def survival_forest(settings: ForestSettings, rows: DataFrame, candidate: int) -> RandomForestClassificationModel:
    return settings.fit(RandomForestClassifier, rows, candidate, predictionCol="__pred", rawPredictionCol="__raw", probabilityCol="__prob")


def fit_survival(train_rows: DataFrame, design: list[tuple[str, str]], grid_length: int,
                 settings: ForestSettings) -> SurvivalModel:
    """Tune features-per-split by stratified k-fold accuracy, then refit on all rows."""
    stmt = design_statement(design, "__d")
    names = [f"__d{i}" for i in range(len(design))]
    sqlt = SQLTransformer(statement=stmt)
    data = sqlt.transform(train_rows).select("PassengerId", F.col("Survived").cast("double").alias("__label"), *names)
    bins, widths, counts = training_rows(data, names, settings, strata="__label")
    candidates = grid_candidates(len(design), grid_length)
    rows = cross_validate_blocks(in_blocks(counts), widths, candidates, settings.growth(), True, 0.0)
    report = summarize(train_rows.sparkSession, rows, ["accuracy", "kappa"], "accuracy", "accuracy",
                       higher_is_better=True)
    report = report.select("candidate", "accuracy", "kappa", "accuracy_sd", "selected")
    chosen = selected_candidate(report)
    learnt = weighted(counts)
    forest = survival_forest(settings, learnt, chosen)
    asm = VectorAssembler(inputCols=bins.getOutputCols(), outputCol="__features")
    model = PipelineModel(stages=[sqlt, bins, asm, forest])
    return SurvivalModel(model, report, chosen, [n for n, _ in design], learnt)


def load_survival(path: str, feature_names: list[str]) -> SurvivalModel:
    return SurvivalModel(PipelineModel.load(path), None, -1, feature_names)


def extended_levels(train_rows: DataFrame) -> tuple[list[str], list[str]]:
    """Title and Deck level lists fitted on the labeled feature rows."""
    return fit_levels(train_rows, "Title"), fit_levels(train_rows, "Deck")
