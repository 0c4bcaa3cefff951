from citydesk.cli import main

main()
