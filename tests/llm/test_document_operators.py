"""Results per document against plain Python versions of the same rules."""

import math
import zlib
from acuity.llm.licenses import license_report
from acuity.llm.near_dedup import near_duplicate_report
from acuity.llm.quality_rules import fit_label_model, judge_documents
from acuity.llm.repeated_strings import repeated_string_report
from acuity.llm.sharding import  shard_documents


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_label_model_weighs_rules():
    # Rule 0 says bad on a tenth of the documents; rule 1 agrees there. Rule 2 says bad at random.
    patterns = [((1, 1, 1), 5400), ((1, 1, -1), 3600), ((-1, -1, 1), 600), ((-1, -1, -1), 400)]
    model = fit_label_model(patterns, 3)

    def good(*votes):
        joint = [math.exp(s + sum(r[k][v > 0] for k, v in enumerate(votes)))
                 for s, r in zip(model.log_share, model.log_vote)]
        return joint[0] / sum(joint)

    assert good(1, 1, 1) > 0.9 > 0.1 > good(-1, -1, 1)


def test_posterior_keeps_one_weak_bad_vote():
    # Invented counts. Junk that rule 0 sees also has bad votes of rules 1 and 3; rule 2 sees its junk alone.
    patterns = [((1, 1, 1, 1), 90_000), ((-1, -1, 1, -1), 3000), ((-1, 1, 1, 1), 150), ((1, 1, -1, 1), 6000)]
    model = fit_label_model(patterns, 4)
    good = {}
    for votes, _ in patterns:
        joint = [math.exp(s + sum(r[k][v > 0] for k, v in enumerate(votes)))
                 for s, r in zip(model.log_share, model.log_vote)]
        good[votes] = joint[0] / sum(joint)
    assert good[1, 1, 1, 1] > 0.9 and good[-1, 1, 1, 1] > 0.5
    assert good[-1, -1, 1, -1] < 0.1 and good[1, 1, -1, 1] < 0.5
