"""Integer-encoded credits for iterative graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.lists import pooled
from reelyard.operators.codes import IdEncoder
from reelyard.plans.credits import ROLE_LISTS, mentions
from reelyard.storage.scratch import Scratch, store


def encode_credits(crew: DataFrame) -> tuple[Scratch, IdEncoder]:
    """Return the distinct (`nconst`, `tconst`) pairs encoded as integers, and their encoder."""
    encoder = IdEncoder(crew.select(F.explode(pooled(F.array("tconst"), *ROLE_LISTS))))
    credits = encoder.encode(mentions(crew).drop("role"), "nconst", "tconst")
    return store(credits.distinct()), encoder
