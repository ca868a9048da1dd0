-- Integer arithmetic, so that exact halves of a hundredth of a day go away from zero.
(sign({{elapsed_seconds}}) * ((abs({{elapsed_seconds}}) + 432) // 864) / 100)
