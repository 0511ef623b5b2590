"""Preparation of text corpora for training language models.

Each module holds one operation on a DataFrame of documents: exact and near
duplicate removal, toxicity scoring, personal data, main text of web pages,
fingerprints, source mixing, packing, sharding, quote linking, repeated
passages, runs of repeating words and a manifest with proofs. ``queries``
applies them to the stored tables. Nothing else in the library imports this
package.
"""
