"""Default muscle group rules, used when no rule tables are provided."""

# Exercises in the standard catalogue, by primary muscle group.
EXERCISES_BY_MUSCLE_GROUP = {
    "Chest": (
        "Bench Press (Barbell)",
        "Bench Press (Dumbbell)",
        "Incline Bench Press (Barbell)",
        "Incline Bench Press (Dumbbell)",
        "Decline Bench Press (Barbell)",
        "Chest Fly (Dumbbell)",
        "Chest Fly (Cable)",
        "Chest Fly (Machine)",
        "Chest Press (Machine)",
        "Push Up",
        "Dip",
    ),
    "Back": (
        "Deadlift (Barbell)",
        "Deadlift (Dumbbell)",
        "Pull Up",
        "Chin Up",
        "Lat Pulldown (Cable)",
        "Lat Pulldown (Machine)",
        "Seated Cable Row - V Grip (Cable)",
        "Seated Cable Row (Cable)",
        "Bent Over Row (Barbell)",
        "Bent Over Row (Dumbbell)",
        "T-Bar Row",
        "Rowing Machine",
        "Back Extension",
        "Shrug (Barbell)",
        "Shrug (Dumbbell)",
    ),
    "Shoulders": (
        "Shoulder Press (Barbell)",
        "Shoulder Press (Dumbbell)",
        "Overhead Press (Barbell)",
        "Overhead Press (Dumbbell)",
        "Lateral Raise (Dumbbell)",
        "Lateral Raise (Cable)",
        "Lateral Raise (Machine)",
        "Front Raise (Dumbbell)",
        "Front Raise (Cable)",
        "Rear Delt Fly (Dumbbell)",
        "Rear Delt Fly (Cable)",
        "Rear Delt Fly (Machine)",
        "Face Pull",
        "Shoulder Rehab Pulling Band Apart",
        "Arnold Press (Dumbbell)",
    ),
    "Legs": (
        "Squat (Barbell)",
        "Squat (Dumbbell)",
        "Squat (Machine)",
        "Front Squat (Barbell)",
        "Goblet Squat",
        "Leg Press (Machine)",
        "Hack Squat (Machine)",
        "Pendulum Squat (Machine)",
        "Leg Extension (Machine)",
        "Seated Leg Curl (Machine)",
        "Lying Leg Curl (Machine)",
        "Romanian Deadlift (Barbell)",
        "Romanian Deadlift (Dumbbell)",
        "Bulgarian Split Squat",
        "Lunge (Dumbbell)",
        "Lunge (Barbell)",
        "Step Up",
        "Hip Thrust (Barbell)",
        "Hip Thrust (Machine)",
        "Glute Kickback (Machine)",
        "Adduction (Machine)",
        "Abduction (Machine)",
        "Standing Calf Raise",
        "Seated Calf Raise (Machine)",
        "Calf Press (Machine)",
        "Treadmill",
    ),
    "Triceps": (
        "Triceps Pushdown",
        "Triceps Extension (Dumbbell)",
        "Triceps Extension (Cable)",
        "Triceps Extension (Barbell)",
        "Skullcrusher (Barbell)",
        "Close Grip Bench Press (Barbell)",
        "Diamond Push Up",
    ),
    "Biceps": (
        "Bicep Curl (Barbell)",
        "Bicep Curl (Dumbbell)",
        "Bicep Curl (Cable)",
        "Bicep Curl (Machine)",
        "Hammer Curl (Dumbbell)",
        "Hammer Curl (Cable)",
        "Preacher Curl (Barbell)",
        "Preacher Curl (Dumbbell)",
        "Concentration Curl (Dumbbell)",
        "Incline Curl (Dumbbell)",
        "Reverse Curl (Barbell)",
        "Reverse Curl (Dumbbell)",
    ),
    "Core": (
        "Plank",
        "Hanging Leg Raise",
        "Leg Raise",
        "Crunch",
        "Sit Up",
        "Russian Twist",
        "Ab Wheel Rollout",
        "Cable Crunch",
    ),
}

# Fallback keywords for names that are not in the catalogue, in priority order.
KEYWORDS_BY_MUSCLE_GROUP = {
    "Chest": ("chest", "bench", "fly"),
    "Back": ("deadlift", "row", "pulldown", "pull up", "chin up", "shrug", "rowing"),
    "Shoulders": (
        "press",
        "lateral raise",
        "front raise",
        "rear delt",
        "face pull",
        "shoulder",
        "arnold",
    ),
    "Legs": (
        "squat",
        "leg press",
        "leg extension",
        "leg curl",
        "lunge",
        "hip thrust",
        "calf",
        "treadmill",
    ),
    "Triceps": ("triceps", "pushdown", "skullcrusher"),
    "Biceps": ("bicep", "curl", "hammer curl"),
    "Core": ("plank", "crunch", "leg raise", "ab wheel", "sit up"),
}
