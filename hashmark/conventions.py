"""Key columns, units and event tags of the tracking data.

Lengths are in yards. Headings are in degrees, with 0 along +y and 270 along +x.
"""

PLAY = ["game_id", "play_id"]
TRAJECTORY = [*PLAY, "nfl_id"]
FRAME = [*PLAY, "frame_id"]

FRAMES_PER_SECOND = 10.0
FIELD_LENGTH = 120.0
FIELD_WIDTH = 53.3

# Display name that identifies the ball in the tracking data.
BALL_NAME = "football"

# Maps each play phase to its event tags.
PHASE_TAGS = {
    "snap": ("ball_snap",),
    "pass": ("pass_forward",),
    "reached": ("pass_arrived",),
    "arrived": (
        "pass_outcome_caught",
        "pass_outcome_incomplete",
        "pass_outcome_touchdown",
        "pass_outcome_interception",
    ),
    "handoff": ("handoff",),
    "tackled": ("tackle",),
}
PASS_PHASES = ("snap", "pass", "arrived")
RUN_PHASES = ("snap", "handoff", "tackled")

# Differences smaller than this are floating-point noise.
TOLERANCE = 1e-9
