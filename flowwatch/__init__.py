"""flowwatch: Spark jobs that prepare labelled network-flow tables, score 10-flow windows with a
CNN-LSTM detector, and turn detections into alerts, health scores, attack episodes and incident
reports, in batch and in Structured Streaming."""

__version__ = "0.1.0"
