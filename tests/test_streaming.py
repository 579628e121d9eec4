"""Online learners: the batch replay against a NumPy statement of the update
rule, the restart law, and the live streaming job against the replay."""

import datetime
import math
import os
import re
import tempfile
import time
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from mlweave.plans import streams
from mlweave.streaming import online, replay
from mlweave.streaming.job import start_online_kmeans, start_online_regression

T0 = datetime.datetime(2026, 1, 1)


def make_stream(seed=0):
    """A small landed stream: linear (8 features) and logistic (16)."""
    rng = np.random.default_rng(seed)
    rows, line_id = [], 0
    files = []
    for k in range(8):
        for model, d in (("linear", 8), ("logistic", 16)):
            role = "test" if k % 3 == 2 else "train"
            files.append((model, role, f"{model}/{role}/batch-{k:03d}.txt", d))
    rng.shuffle(files)
    for minute, (model, role, name, d) in enumerate(files):
        for n in range(int(rng.integers(3, 12))):
            x = np.round(rng.normal(size=d), 3)
            if role == "train":
                y = float(rng.integers(0, 2)) if model == "logistic" else float(np.round(x.sum() + rng.normal(), 4))
                vec = "[" + ", ".join(str(v) for v in x) + "]"
                if n % 4 == 1:
                    nz = [i for i in range(d) if i % 2 == 0]
                    x[[i for i in range(d) if i % 2 == 1]] = 0.0
                    vec = f"({d},[{','.join(map(str, nz))}],[{','.join(str(x[i]) for i in nz)}])"
                line = f"({y},{vec})"
            else:
                line = "[" + ",".join(str(v) for v in x) + "]"
            rows.append((line_id, model, role, name, T0 + datetime.timedelta(minutes=minute), n + 1, line))
            line_id += 1
        rows.append((line_id, model, role, name, T0 + datetime.timedelta(minutes=minute), 99, "(1.0,[1,2"))
        line_id += 1
    # A file arriving again later under the same name: a replay to skip.
    first = [r for r in rows if r[3] == files[0][2]]
    for r in first:
        rows.append((line_id, r[1], r[2], r[3], T0 + datetime.timedelta(days=1), r[5], r[6]))
        line_id += 1
    return rows


SCHEMA = ("line_id bigint, model string, role string, file_name string, file_time timestamp_ntz, "
          "line_no int, line string")


def parse_vector(text, d):
    text = text.strip()
    m = re.fullmatch(r"\[(.*)\]", text)
    if m:
        vals = [float(v) for v in m.group(1).split(",")] if m.group(1).strip() else []
        return vals if len(vals) == d else None
    m = re.fullmatch(r"\((\d+),\[(.*)\],\[(.*)\]\)", text)
    if m and int(m.group(1)) == d:
        out = [0.0] * d
        for i, v in zip(m.group(2).split(","), m.group(3).split(",")):
            out[int(i)] = float(v)
        return out
    return None


def steps_on_arrays(w: np.ndarray, x: np.ndarray, y: np.ndarray, cfg) -> np.ndarray:
    """The update rule written out for a batch held in NumPy arrays."""
    if len(y) == 0:
        return w
    w = np.asarray(w, dtype=float)
    for t in range(1, cfg.iterations + 1):
        eta = cfg.step / math.sqrt(t)
        margin = x @ w
        r = 1.0 / (1.0 + np.exp(-margin)) - y if cfg.loss == "logistic" else margin - y
        g = (x * r[:, None]).mean(axis=0)
        w_new = w * (1.0 - eta * cfg.reg) - eta * g
        done = t >= 2 and np.linalg.norm(w_new - w) < cfg.tol * max(np.linalg.norm(w_new), 1.0)
        w = w_new
        if done:
            break
    return w


def numpy_run(rows, model):
    """The update rule written out with NumPy, file by file."""
    cfg = replay.CONFIGS[model]
    mine = [r for r in rows if r[1] == model]
    first = {}
    for r in mine:
        first[r[3]] = min(first.get(r[3], r[4]), r[4])
    files = sorted({(first[r[3]], r[3], r[2]) for r in mine})
    w = np.zeros(cfg.width)
    preds, states = {}, []
    for _, name, role in files:
        lines = [r for r in mine if r[3] == name and r[4] == first[name]]
        if role == "test":
            for r in lines:
                v = parse_vector(r[6], cfg.width)
                if v is not None:
                    z = float(np.dot(w, v))
                    preds[r[0]] = z if model == "linear" else 1 / (1 + math.exp(-z))
            continue
        xs, ys = [], []
        for r in lines:
            m = re.fullmatch(r"\((-?[0-9.]+),(.*)\)", r[6].strip())
            v = parse_vector(m.group(2), cfg.width) if m else None
            if v is not None:
                xs.append(v)
                ys.append(float(m.group(1)))
        if xs:
            w = steps_on_arrays(w, np.array(xs), np.array(ys), cfg)
        states.append((name, len(xs), w.copy()))
    return preds, states


@pytest.mark.parametrize("model", ["linear", "logistic"])
def test_replay_matches_numpy_rule(spark, model):
    rows = make_stream()
    lines = spark.createDataFrame(rows, SCHEMA)
    res = replay.replay_online_regression(lines, model)
    want_preds, want_states = numpy_run(rows, model)
    got = {r.line_id: (r.prediction if model == "linear" else r.probability)
           for r in res.predictions.collect()}
    assert set(got) == set(want_preds)
    for k, v in want_preds.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)
    states = sorted(res.state.collect(), key=lambda r: r.batch_no)
    assert [(s.file_name, s.points) for s in states] == [(n, m) for n, m, _ in want_states]
    assert np.allclose(states[-1].weights, want_states[-1][2], rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("model", ["linear", "logistic"])
def test_restart_from_state_gives_same_rows(spark, model):
    lines = spark.createDataFrame(make_stream(1), SCHEMA)
    full = replay.replay_online_regression(lines, model)
    full_state = sorted(full.state.collect(), key=lambda r: r.batch_no)
    partial = full.state.filter(f"batch_no <= {len(full_state) // 2}")
    resumed = replay.replay_online_regression(lines, model, prior_state=partial)
    again = sorted(resumed.state.collect(), key=lambda r: r.batch_no)
    assert [(r.file_name, r.batch_no, r.points) for r in again] == \
        [(r.file_name, r.batch_no, r.points) for r in full_state]
    assert np.allclose(again[-1].weights, full_state[-1].weights, rtol=1e-12)
    a = sorted((r.line_id, r.prediction) for r in full.predictions.collect())
    b = sorted((r.line_id, r.prediction) for r in resumed.predictions.collect())
    assert [k for k, _ in a] == [k for k, _ in b]
    assert np.allclose([v for _, v in a], [v for _, v in b], rtol=1e-12)


def land_files(rows, folder, model, upto=None):
    """Write the stream's files (first arrivals) into folder/train and
    folder/test with modification times in arrival order."""
    mine = [r for r in rows if r[1] == model]
    first = {}
    for r in mine:
        first[r[3]] = min(first.get(r[3], r[4]), r[4])
    files = sorted({(first[r[3]], r[3], r[2]) for r in mine})[:upto]
    base = time.time() - 3600
    for k, (_, name, role) in enumerate(files):
        path = os.path.join(folder, role, os.path.basename(name))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(r[6] for r in mine if r[3] == name and r[4] == first[name]) + "\n")
        os.utime(path, (base + k, base + k))
    return len(files)


def run_job(spark, folder, out, ckpt, model):
    q = start_online_regression(spark, model, folder, out, ckpt, available_now=True)
    q.awaitTermination(300)
    q.stop()


def test_streaming_job_matches_replay_and_survives_restart(spark):
    rows = make_stream(2)
    model = "linear"
    res = replay.replay_online_regression(spark.createDataFrame(rows, SCHEMA), model)
    want = sorted(round(r.prediction, 9) for r in res.predictions.collect())
    final = sorted(res.state.collect(), key=lambda r: r.batch_no)[-1].weights

    work = tempfile.mkdtemp(prefix="stream-test-")
    folder, out, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    n = land_files(rows, folder, model, upto=5)
    run_job(spark, folder, out, ckpt, model)
    land_files(rows, folder, model)
    run_job(spark, folder, out, ckpt, model)

    got = spark.read.parquet(out)
    assert sorted(round(r.prediction, 9) for r in got.collect()) == want
    states = spark.read.parquet(os.path.join(ckpt, "model_state")).orderBy("batch_id").collect()
    assert len(states) > n
    assert np.allclose(states[-1].weights, final, rtol=1e-9)


def test_streaming_kmeans_job_runs_and_feeds_back(spark):
    rng = np.random.default_rng(4)
    work = tempfile.mkdtemp(prefix="kmeans-test-")
    folder, out, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    base = time.time() - 3600
    for k, role in enumerate(["train", "train", "test"]):
        path = os.path.join(folder, role, f"batch-{k}.txt")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pts = np.vstack([rng.normal(0, 0.1, (5, 3)), rng.normal(5, 0.1, (5, 3))])
        with open(path, "w") as fh:
            fh.write("\n".join("[" + ",".join(str(round(v, 4)) for v in p) + "]" for p in pts) + "\nbad\n")
        os.utime(path, (base + k, base + k))
    cfg = online.KMeansConfig(k=2, width=3, seed=1)
    q = start_online_kmeans(spark, folder, out, ckpt, cfg=cfg)
    q.awaitTermination(300)
    q.stop()
    scored = spark.read.parquet(out).collect()
    assert len(scored) == 10
    assert len({r.cluster for r in scored}) == 2
    assert os.path.isdir(os.path.join(folder, "train", "feedback"))


def test_resumed_job_publishes_every_batch_once(spark, tmp_path):
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    rows = make_stream(3)
    cut = sorted({r[4] for r in rows})[7]
    for part in ("early", "all"):
        kept = [r for r in rows if part == "all" or r[4] < cut]
        spark.createDataFrame(kept, SCHEMA).write.parquet(str(tables / part / "stream_lines.parquet"))
        got = streams.streaming_logistic_regression_job(spark, str(tables / part), out_dir=out).collect()
    want, states = numpy_run(rows, "logistic")
    assert {r["line_id"]: r["probability"] for r in got} == pytest.approx(want, rel=1e-9)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/logistic_scored/*").collect())) == sorted(map(tuple, got))
    assert spark.read.parquet(f"{out}/logistic_state/*").count() == len(states)
    errors = replay.batch_errors(spark.createDataFrame(rows, SCHEMA), streams.online_state_history(spark, str(tables / "all")))
    first = errors.filter("model = 'logistic' and batch_no = 1").first()
    labels = [float(r[6].strip()[1:4]) for r in rows if r[3] == first["file_name"] and r[4] < T0 + datetime.timedelta(days=1) and r[5] < 99]
    assert (first["points"], first["error"]) == (len(labels), pytest.approx(np.mean(labels)))  # zero weights say class 0


def make_kmeans_stream(seed=5):
    rng = np.random.default_rng(seed)
    rows, line_id = [], 0
    for k in range(9):
        role = "test" if k % 3 == 2 else "train"
        name = f"kmeans/{role}/batch-{k:03d}.txt"
        n = 0 if k == 4 else int(rng.integers(3, 9))
        for r in range(n):
            centre = [0.0, 0.0, 0.0] if r % 2 else [6.0, -2.0, 1.0]
            p = np.round(rng.normal(centre, 0.5), 3)
            rows.append((line_id, "kmeans", role, name, T0 + datetime.timedelta(minutes=k), r + 1,
                         "[" + ", ".join(str(v) for v in p) + "]"))
            line_id += 1
        rows.append((line_id, "kmeans", role, name, T0 + datetime.timedelta(minutes=k), 99, "[1,2"))
        line_id += 1
    return rows


def numpy_kmeans(spark, rows, cfg):
    centres, weights = online.random_centres(spark, cfg)
    files = sorted({(r[4], r[3], r[2]) for r in rows})
    states, assigned = [], {}
    for _, name, role in files:
        pts = []
        for r in rows:
            if r[3] == name:
                v = parse_vector(r[6], 3)
                if v is not None:
                    pts.append((r[0], np.array(v)))
        if role == "test":
            for lid, p in pts:
                assigned[lid] = int(np.argmin(((centres - p) ** 2).sum(1)))
        counts, sums = np.zeros(cfg.k), np.zeros((cfg.k, cfg.width))
        for _, p in pts:
            c = int(np.argmin(((centres - p) ** 2).sum(1)))
            counts[c] += 1
            sums[c] += p
        if pts:
            centres, weights = online.apply_kmeans_sums(centres, weights, counts, sums, cfg)
        states.append((name, len(pts), centres.copy(), weights.copy()))
    return states, assigned


def test_kmeans_replay_matches_numpy_rule(spark):
    rows = make_kmeans_stream()
    cfg = online.KMeansConfig(k=3, width=3, seed=2)
    res = replay.replay_online_kmeans(spark.createDataFrame(rows, SCHEMA), cfg)
    want, assigned = numpy_kmeans(spark, rows, cfg)
    got = sorted(res.state.collect(), key=lambda r: r.batch_no)
    assert [(r.file_name, r.points) for r in got] == [(n, m) for n, m, _, _ in want]
    for r, (_, _, c, n) in zip(got, want):
        assert np.allclose(r.centres, c.ravel(), rtol=1e-9, atol=1e-12)
        assert np.allclose(r.weights, n, rtol=1e-9)
    clusters = {r.line_id: r.cluster for r in res.predictions.collect()}
    assert clusters == assigned


@pytest.mark.parametrize("model", ["linear", "logistic"])
def test_multi_file_triggers_match_replay(spark, model):
    rows = make_stream(6)
    res = replay.replay_online_regression(spark.createDataFrame(rows, SCHEMA), model)
    col = "prediction" if model == "linear" else "probability"
    want = sorted(round(r[col], 9) for r in res.predictions.collect())
    final = sorted(res.state.collect(), key=lambda r: r.batch_no)[-1].weights
    work = tempfile.mkdtemp(prefix="stream-multi-")
    folder, out, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    land_files(rows, folder, model, upto=4)
    for _ in range(2):
        q = start_online_regression(spark, model, folder, out, ckpt, files_per_trigger=3)
        q.awaitTermination(300)
        q.stop()
        land_files(rows, folder, model)
    got = sorted(round(r[col], 9) for r in spark.read.parquet(out).collect())
    assert got == want
    states = spark.read.parquet(os.path.join(ckpt, "model_state")).orderBy("batch_id").collect()
    assert np.allclose(states[-1].weights, final, rtol=1e-9)


def jobs_of(spark, group, run):
    spark.sparkContext.setJobGroup(group, group)
    run()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def days_of(rows, days):
    """The same files again on later days, under new names."""
    return [(r[0] + 10_000 * day, *r[1:3], f"{day}/{r[3]}", r[4] + datetime.timedelta(days=2 * day), *r[5:])
            for day in range(days) for r in rows]


@pytest.mark.parametrize("model", ["linear", "logistic"])
def test_more_small_files_take_no_more_jobs(spark, model):
    few, many = (spark.createDataFrame(days_of(make_stream(8), days), SCHEMA) for days in (1, 6))
    first = jobs_of(spark, f"few-{model}", lambda: replay.replay_online_regression(few, model))
    assert jobs_of(spark, f"many-{model}", lambda: replay.replay_online_regression(many, model)) <= first + 2


@pytest.mark.parametrize("model", ["linear", "logistic"])
def test_files_over_several_partitions_match_numpy_rule(spark, monkeypatch, model):
    monkeypatch.setattr(online, "learn_in_order", partial(online.learn_in_order, limit=8))
    rows = make_stream(9)
    state = replay.replay_online_regression(spark.createDataFrame(rows, SCHEMA), model).state.orderBy("batch_no").collect()
    want = numpy_run(rows, model)[1]
    assert max(n for _, n, _ in want) > 8 > min(n for _, n, _ in want)
    assert np.allclose([r["weights"] for r in state], [w for _, _, w in want], rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("job", [
    "online_error_report", "online_state_history", "streaming_logistic_regression_job",
    "streaming_linear_regression_job", "online_kmeans_centres", "online_linear_weights",
    "streaming_kmeans_job", "kmeans_retrain_job"])
def test_jobs_do_not_grow_with_the_number_of_files(spark, tmp_path, job):
    taken = []
    for days in (1, 6):
        folder = str(tmp_path / str(days))
        rows = days_of(make_stream(8) + make_kmeans_stream(), days)
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/stream_lines.parquet")
        spark.createDataFrame([(k, f"{k % 7} {k % 5} 1.5") for k in range(50)], "line_id bigint, line string").write.parquet(f"{folder}/vector_lines.parquet")
        options = {"rounds": 1} if job == "kmeans_retrain_job" else {}
        taken.append(jobs_of(spark, f"{job}-{days}", lambda: getattr(streams, job)(spark, folder, **options)))
    assert taken[1] <= taken[0] + 4


@pytest.mark.parametrize("model", ["linear", "logistic"])
def test_published_scores_take_no_job_per_file(spark, tmp_path, model):
    taken = []
    for days in (1, 6):
        folder, rows = str(tmp_path / str(days)), days_of(make_stream(8), days)
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/stream_lines.parquet")
        job = getattr(streams, f"streaming_{model}_regression_job")
        taken.append(jobs_of(spark, f"published-{model}-{days}", lambda: job(spark, folder, out_dir=f"{folder}/out")))
        names = {r[3] for r in rows if r[1:3] == (model, "test")}
        for name in names:
            kept = spark.read.parquet(f"{folder}/out/{model}_scored/{name.replace('/', '-')}")
            assert {r["file_name"] for r in kept.collect()} == {name}
    assert taken[1] <= taken[0] + 4


def test_each_name_is_written_once(spark, tmp_path):
    from mlweave.sources.tables import write_each_once
    first, second = (spark.createDataFrame(rows, "name string, x int") for rows in (
        [("a", 1), ("b: 50%=é", 2)], [("a", 3), ("b: 50%=é", 4), ("c", 5), ("c", 6)]))
    write_each_once(first, str(tmp_path), F.col("name"))
    (tmp_path / "a" / "_SUCCESS").unlink()  # as if that write had stopped here
    write_each_once(second, str(tmp_path), F.col("name"))
    assert {f.name for f in tmp_path.iterdir()} == {"_attempts", "a", "b: 50%=é", "c"}
    assert sorted(r["x"] for f in ("a", "b: 50%=é", "c") for r in spark.read.parquet(f"{tmp_path}/{f}").collect()) == [2, 3, 5, 6]


def test_error_report_parses_no_line_again(spark, tmp_path):
    spark.createDataFrame(make_stream(8), SCHEMA).write.parquet(f"{tmp_path}/stream_lines.parquet")
    report = streams.online_error_report(spark, str(tmp_path))
    assert report.count() > 0
    assert "RLIKE" not in report._jdf.queryExecution().optimizedPlan().toString()
