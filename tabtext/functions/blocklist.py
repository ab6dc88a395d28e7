"""Default block list for rule-based moderation.

BLOCKED_WORDS are the insults the comment moderators block, lower case.
Every job that uses a block list takes it as a parameter; this is only the
default.
"""

BLOCKED_WORDS = (
    "skrunk clodpate grubnik dolthead blorthy kinhater frazzing nitwaddle goonbag vexlord snarfwit muckbrain"
).split()
