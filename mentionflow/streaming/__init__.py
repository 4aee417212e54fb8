"""Structured Streaming jobs: rolling counts, boards, snapshots and upserts.

Every job checkpoints under the cluster's checkpoint folder and writes each
micro-batch's output to a folder named by its batch id, replacing it on a
retry, so a replayed batch changes nothing and a restart resumes after the
last committed batch.
"""
