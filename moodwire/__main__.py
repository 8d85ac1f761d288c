from moodwire.cli import main

main()
