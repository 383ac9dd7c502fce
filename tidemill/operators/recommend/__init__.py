"""Build recommendation candidates and click-model samples from the play log and video catalog.

``hid`` identifies a viewer and ``vid`` a video. An *impression* is a play long enough to show interest.
"""
