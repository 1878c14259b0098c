"""The detector's three classes and the map from raw dataset labels to them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector classes by id.
CLASS_NAMES = ("Normal", "DDoS", "Botnet")
NORMAL, DDOS, BOTNET = 0, 1, 2
ATTACK_NAMES = ("DDoS", "Botnet")

# Raw dataset labels mapped to each class, matched case-sensitively after stripping white space.
NORMAL_LABELS = ("BenignTraffic",)
DDOS_LABELS = (
    "DDoS-RSTFINFlood", "DDoS-PSHACK_Flood", "DDoS-SYN_Flood", "DDoS-UDP_Flood", "DDoS-TCP_Flood",
    "DDoS-ICMP_Flood", "DDoS-HTTP_Flood", "DDoS-SlowLoris", "DDoS-ICMP_Fragmentation",
    "DDoS-UDP_Fragmentation", "DDoS-ACK_Fragmentation",
    "DoS-UDP_Flood", "DoS-SYN_Flood", "DoS-TCP_Flood", "DoS-HTTP_Flood",
)
BOTNET_LABELS = ("Mirai-greeth_flood", "Mirai-greip_flood", "Mirai-udpplain")

# White space and Unicode separators, such as tabs and no-break spaces.
_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_label(col: Column | str) -> Column:
    """Label without leading and trailing white space; NULL stays NULL.

    Every pass over the flows does this for every row, so it is a plain trim and no pattern."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_SPACE))


def class_id_of(stripped: Column) -> Column:
    """Class id of a stripped raw label, NULL when the label map does not know it."""
    return (F.when(stripped.isin(*NORMAL_LABELS), F.lit(NORMAL))
            .when(stripped.isin(*DDOS_LABELS), F.lit(DDOS))
            .when(stripped.isin(*BOTNET_LABELS), F.lit(BOTNET))
            .cast("int"))


def class_name_of(class_id: Column) -> Column:
    """Class name of a class id (NULL for anything but 0, 1, 2)."""
    return (F.when(class_id == NORMAL, F.lit(CLASS_NAMES[0]))
            .when(class_id == DDOS, F.lit(CLASS_NAMES[1]))
            .when(class_id == BOTNET, F.lit(CLASS_NAMES[2])))


def class_id_of_name(name: Column) -> Column:
    """Class id of a class name, compared exactly; NULL for other text."""
    return (F.when(name == CLASS_NAMES[0], F.lit(NORMAL))
            .when(name == CLASS_NAMES[1], F.lit(DDOS))
            .when(name == CLASS_NAMES[2], F.lit(BOTNET))
            .cast("int"))


def is_attack(name: Column) -> Column:
    """True when a predicted class name is DDoS or Botnet (exact text)."""
    return F.coalesce(name.isin(*ATTACK_NAMES), F.lit(False))


def class_table(spark):
    """The three classes as a fixed three-row table (class_id, class_name)."""
    return spark.createDataFrame(list(enumerate(CLASS_NAMES)), "class_id int, class_name string")
